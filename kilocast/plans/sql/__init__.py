"""Reference implementations of the analyses in plain DuckDB SQL, for tests to compare against.

Each file is one ``SELECT`` that may reference the input tables and other files by name. A directive
``-- using a = b`` resolves every reference to ``a`` to file ``b``, including in the statement's dependencies.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- using (\w+) = (\w+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a complete statement from the named SQL file, with its dependencies as common table expressions."""
    sql_dir = files(__name__)
    substitutions = dict(
        _SUBSTITUTION_PATTERN.findall((sql_dir / f"{name}.sql").read_text("utf-8"))
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = (sql_dir / f"{substitutions.get(cte_name, cte_name)}.sql").read_text(
            "utf-8"
        )
        for dependency in _TABLE_REFERENCE_PATTERN.findall(query):
            if dependency not in ctes and (sql_dir / f"{dependency}.sql").is_file():
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{query})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
