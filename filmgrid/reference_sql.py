"""Reference statements in DuckDB SQL, used by the tests to check the Spark jobs.

Each statement runs over views named after the landed tables (movie_docs,
movie_requests, fetch_attempts).  The clean table is restated once, as a
chain of common table expressions, and the per-result statements build on it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def clean_movies_ctes() -> str:
    """The WITH clause that defines clean_values and clean_movies (and their inputs)."""
    text = (_HERE / "operators" / "clean_movies.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def over_clean(select: str) -> str:
    """A statement that reads the clean table as ``clean_movies``."""
    body = select.strip()
    if body[:4].upper() == "WITH":
        return clean_movies_ctes() + ",\n" + body[4:]
    return clean_movies_ctes() + "\n" + body


def rnd2(expr: str) -> str:
    """Half-up rounding to 2 decimals on the shortest decimal form of a double."""
    return f"CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def money_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38, 2))) AS DOUBLE)"


def money_mean(expr: str) -> str:
    """Exact half-up mean of 2-decimal amounts, in integer cents."""
    s = f"sum(CAST(round({expr} * 100) AS HUGEINT))"
    k = f"count({expr})"
    return f"CASE WHEN {k} > 0 THEN sign({s}) * ((abs({s}) * 2 + {k}) // (2 * {k})) / 100.0 END"
