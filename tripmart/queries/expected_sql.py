"""Load the DuckDB reference SQL that defines each query's expected result."""

from pathlib import Path

_USES_PREFIX = "-- uses: "


def find_sql_files() -> dict[str, Path]:
    """Map the name of each statement to its file."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_expected_sql(name: str) -> str:
    """Return a self-contained statement. Dependencies listed on a first line ``-- uses: a, b`` are inlined as CTEs."""
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return sql
    ctes = (
        f"{dep} AS (\n{load_expected_sql(dep)})"
        for dep in first_line.removeprefix(_USES_PREFIX).split(", ")
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})\n"
