"""Requests to a paged open-data service. This is the part of a paged scan that runs in tasks."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from citydesk.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# HTTP statuses that are worth another try.
_RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


@dataclass(frozen=True)
class Condition:
    """A test that the service applies, like `a >= '2020'`, `b IN ('x', 'y')` or `c IS NOT NULL`."""

    column: str
    operator: str
    value: str | tuple[str, ...] | None = None

    def __str__(self) -> str:
        if isinstance(self.value, tuple):
            return f"{self.column} {self.operator} ({', '.join(map(_quote_literal, self.value))})"
        literal = "" if self.value is None else f" {_quote_literal(self.value)}"
        return f"{self.column} {self.operator}{literal}"


@dataclass(frozen=True)
class AnyOf:
    """A test that a record passes if it passes all tests of any one alternative."""

    alternatives: tuple["Filter", ...]

    def __str__(self) -> str:
        texts = (" AND ".join(map(str, tests)) or "true" for tests in self.alternatives)
        return f"({' OR '.join(texts) or 'false'})"


# Tests that a record must all pass.
Filter = tuple[Condition | AnyOf, ...]


@dataclass(frozen=True)
class PagedQuery:
    """What to ask the service for. Only copies may tie in `order_by`, or pages could overlap."""

    columns: tuple[str, ...]
    order_by: str
    where: Filter = ()
    page_size: int = 1000

    @property
    def key(self) -> str:
        """The column that leads the order. It is never null, and a record's key never changes."""
        return self.order_by.partition(",")[0]

    def keyed(self, operator: str, value: object = None) -> "PagedQuery":
        """The same query with a further condition on the key, if there is a value to compare."""
        if value is None:
            return self
        return replace(
            self, where=(*self.where, Condition(self.key, operator, str(value)))
        )

    def parameters(self, offset: int) -> dict[str, str]:
        """The URL parameters that ask for the page at `offset`."""
        parameters = {
            "$select": ",".join(self.columns),
            "$where": " AND ".join(map(str, self.where)),
            "$order": self.order_by,
            "$limit": str(self.page_size),
            "$offset": str(offset),
        }
        return {name: value for name, value in parameters.items() if value}


# Returns the JSON text of a query's page at an offset, or raises.
Transport = Callable[[PagedQuery, int], str]


@dataclass(frozen=True)
class HttpTransport:
    """Fetches pages from a dataset's URL, and backs off while the service is busy."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    pauses: tuple[float, ...] = (1, 5, 25)
    opener: Callable = urlopen

    def _get(self, request: Request) -> str:
        with self.opener(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()

    def __call__(self, query: PagedQuery, offset: int) -> str:
        address = f"{self.url}?{urlencode(query.parameters(offset))}"
        request = Request(address, headers=dict(self.headers))
        for pause in self.pauses:
            try:
                return self._get(request)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _RETRYABLE_STATUS_CODES
                ):
                    raise
                time.sleep(pause)
        return self._get(request)


def parse_records(body: str) -> list[dict]:
    document = json.loads(body)
    records = document.get("results") if isinstance(document, dict) else document
    if not isinstance(records, list) or not all(
        isinstance(one, dict) for one in records
    ):
        raise ValueError("A page is not an array of records")
    return records


def fetch_page(transport: Transport, query: PagedQuery, offset: int = 0) -> list[dict]:
    records = parse_records(transport(query, offset))
    if len(records) > query.page_size:
        raise ValueError(
            f"A page holds {len(records)} records; {query.page_size} were asked for"
        )
    return records


def find_range_boundaries(
    transport: Transport, query: PagedQuery, max_ranges: int
) -> list[str]:
    """Keys that divide the query's records into about equal ranges, however the keys are spread.

    It hops through the keys with pages of one, and doubles its stride whenever the ranges become
    too many. So the requests grow only with the logarithm of the table.
    """
    probe = replace(query, columns=(query.key,), page_size=1)
    borders, stride = [], query.page_size
    while found := fetch_page(transport, probe.keyed(">", *borders[-1:]), stride - 1):
        borders.append(str(found[0][query.key]))
        if len(borders) >= max_ranges:
            borders, stride = borders[1::2], 2 * stride
    return borders


def _paginate_by_offset(
    transport: Transport, query: PagedQuery, offset: int
) -> Iterator[list[dict]]:
    while page := fetch_page(transport, query, offset):
        yield page
        offset += len(page)


def paginate_by_key(transport: Transport, query: PagedQuery) -> Iterator[list[dict]]:
    """All records of a query, of which each that stays in the table comes exactly once.

    An offset shifts with every record inserted or deleted before it. So each page is asked for from
    the key at which the one before ended, and that key's records are left to it. Only a key that
    has a page to itself is paged by offset, within itself. It takes an empty page to end the scan,
    so a service that sends shorter pages than were asked for loses nothing.
    """
    rest = query
    while page := fetch_page(transport, rest):
        last = page[-1][query.key]
        before = [record for record in page if record[query.key] != last]
        if rest == (rest := query.keyed(">=" if before else ">", last)):
            raise ValueError(f"The service ignores the condition on {query.key}")
        yield before or page
        if not before:
            yield from _paginate_by_offset(transport, query.keyed("=", last), len(page))
