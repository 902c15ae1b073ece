"""A stand-in for the statistics API that answers inside the task, so that no server or network is needed."""

import dataclasses
import json
from urllib.parse import parse_qs, urlsplit

from gridtally.execution import register_pickle_by_value
from gridtally.sources.http_client import HttpResponse

register_pickle_by_value(__name__)


@dataclasses.dataclass
class FakeApi:
    """Serves so many coal records for each location, and fails where it is told to.

    Attributes:
        sizes: The number of records of each location.
        down: The locations and offsets that always fail.
        flaky: Whether the first try at every page times out.
        total_factor: What the true total is multiplied by in the envelope; ``None`` to leave it out.
        answers: Fixed records for the requests whose URL contains the given text.
    """

    sizes: dict[str, int]
    down: tuple[tuple[str, int], ...] = ()
    flaky: bool = False
    total_factor: float | None = 1
    answers: dict[str, list[dict]] = dataclasses.field(default_factory=dict)
    tried: set[str] = dataclasses.field(default_factory=set)

    def __call__(self, url: str, timeout: float) -> HttpResponse:
        if self.flaky and url not in self.tried:
            self.tried.add(url)
            return HttpResponse(None)
        if url.endswith(".csv"):
            return HttpResponse(200, "country,year,coal_electricity\nWorld,2020,7\n")
        for text, data in self.answers.items():
            if text in url:
                return HttpResponse(200, json.dumps({"response": {"data": data}}))
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        location = query.get("facets[location][]")
        offset = int(query.get("offset", 0))
        if (location, offset) in self.down:
            return HttpResponse(503, "down")
        size = self.sizes.get(location, 0)
        record = {
            "period": "2020-01",
            "location": location,
            "sectorid": "99",
            "fueltypeid": "COW",
        }
        data = [
            record | {"generation": at}
            for at in range(size)[offset : offset + int(query.get("length", 0))]
        ]
        total = None if self.total_factor is None else int(size * self.total_factor)
        return HttpResponse(
            200, json.dumps({"response": {"total": total, "data": data}})
        )
