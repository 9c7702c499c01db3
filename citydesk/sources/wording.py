"""Editor-defined text templates for charts and maps, loaded from the `product_texts` table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Row

from citydesk.functions.news_style import format_update_note

MAP, CHART = "map", "chart"


@dataclass(frozen=True)
class Wording:
    """Caption and tooltip templates for one dataset and product kind, keyed by topic."""

    kind: str
    dataset: str
    captions: Mapping[str, str]
    tooltips: Mapping[str, str]

    @classmethod
    def from_rows(cls, rows: Iterable[Row], kind: str, dataset: str) -> "Wording":
        """Build from `product_texts` rows, keeping the row with the lowest `product_id` per topic."""
        sorted_rows = sorted(rows, key=lambda row: row.product_id, reverse=True)
        rows_by_topic = {
            row.topic: row
            for row in sorted_rows
            if (row.kind, row.dataset) == (kind, dataset)
        }
        captions, tooltips = (
            {
                topic: row[name]
                for topic, row in rows_by_topic.items()
                if row[name] is not None
            }
            for name in ("caption_template", "tooltip_template")
        )
        return cls(kind, dataset, captions, tooltips)

    def describe(self, topic: str, source: str, run_date: date) -> dict[str, Any]:
        """Return the product metadata common to all manifests."""
        return {
            "kind": self.kind,
            "dataset": self.dataset,
            "caption": self.captions.get(topic, ""),
            "source": source,
            "note": format_update_note(run_date),
        }
