"""What each query returns, stated independently in DuckDB's SQL. The tests compare the two.

A file holds one SELECT over the extracts. It may read another file's result by that file's name.
That name in braces stands for the whole statement, to be evaluated over other input.
"""

import re
from importlib.resources import files


def list_query_names() -> set[str]:
    """The results that have a SQL definition."""
    names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in names if name.endswith(".sql")}


def build_query_sql(name: str) -> str:
    """One self-contained statement for a result, with the results it reads in front of it."""
    known = list_query_names()
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        text = files(__name__).joinpath(f"{step}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if source in known and source not in steps:
                include(source)
        steps[step] = re.sub(
            r"\{([a-z_]+)\}", lambda found: build_query_sql(found[1]), text
        )

    include(name)
    common_tables = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {common_tables}\nSELECT * FROM {name}"
