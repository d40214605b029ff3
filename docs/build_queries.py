"""Generate ``queries.md`` from the queries' docstrings, signatures and result columns.

PYTHONPATH=. python docs/build_queries.py FOLDER_OF_SMALL_TABLES > docs/queries.md
"""

import inspect
import sys
import textwrap

from panelspark import plans
from panelspark.plans import catalog
from panelspark.session import build_session


def print_section(title: str, obj: object) -> None:
    print(f"{title}\n\n{inspect.getdoc(obj).replace('``', '`')}")


def print_list(title: str, items: list[str]) -> None:
    if items:
        print(
            "\n"
            + textwrap.fill(
                f"{title}: " + ", ".join(f"`{item}`" for item in items), 100
            )
        )


def main(data_dir: str) -> None:
    spark = build_session()
    print_section("# Queries", plans)
    for topic in catalog.TOPICS:
        print_section(f"\n## {topic.__name__}", topic)
        for name, query in catalog.queries().items():
            if query.__module__ == topic.__name__:
                print_section(f"\n### {name}", query)
                print_list("Parameters", list(inspect.signature(query).parameters)[2:])
                print_list("Columns", query(spark, data_dir).columns)


if __name__ == "__main__":
    main(sys.argv[1])
