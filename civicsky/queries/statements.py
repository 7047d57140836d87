"""Reference implementations of the queries in plain DuckDB SQL, for tests to compare against.

Each file in `sql/` defines one named result. A `-- uses: a b` line declares its dependencies;
an `a=c` entry substitutes file `c` for `a`, for example to build the mart from a different input.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_statement(name: str) -> bool:
    return _file(name, __package__).is_file()


def statement(name: str, package: str = __package__) -> str:
    """Build a self-contained query for a result in the package's `sql/`, over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        cte_name, _, override = reference.partition("=")
        if cte_name not in ctes:
            sql = _file(override or cte_name, package).read_text(encoding="utf-8")
            for dependency in " ".join(
                re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
            ).split():
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _file(name: str, package: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
