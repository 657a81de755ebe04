"""Look at physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def find_shuffles(plan: str) -> list[str]:
    """The description of each shuffle in a plan, with the columns that it moves."""
    return re.findall(r"^\(\d+\) Exchange\n.*\n.*", plan, re.MULTILINE)
