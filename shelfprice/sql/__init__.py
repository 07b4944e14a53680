"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``NAME.sql`` file beside this module computes query ``NAME`` over views
named after the input tables.  The tests run each file in DuckDB and compare
its rows with the Spark query's.  ``{name}`` in a file stands for the text of
``shared/name.sql``: common table expressions of the card rules (the last one,
``enriched``, has every feed card with all rules applied) and of the history,
and the order that puts a product's newest row first.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    shared = {p.stem: p.read_text().rstrip() for p in sorted((HERE / "shared").glob("*.sql"))}

    def filled(text: str) -> str:
        while any(f"{{{name}}}" in text for name in shared):
            for name, part in shared.items():
                text = text.replace(f"{{{name}}}", part)
        return text

    return {p.stem: filled(p.read_text()) for p in sorted(HERE.glob("*.sql"))}
