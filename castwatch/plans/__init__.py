"""Named jobs: each reads the fleet tables from a folder and composes operators."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over the tables as views; used in tests."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
