"""Extract the main text of web pages. Each page is processed independently, without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column

from meterlake.llm.common.tasks import map_column
from meterlake.llm.common.texts import utf8
from meterlake.llm.html.lines import read_lines
from meterlake.llm.html.regions import select_content_lines


def extract_main_text(html: Column | str) -> Column:
    """Extract each page's article text, without menus, ads, comments, scripts or markup.

    Entities are decoded, whitespace within a block is collapsed, and blocks are joined with single
    spaces in document order. The whole page is parsed, however long or malformed. Null, empty and
    boilerplate-only pages return an empty string. The result does not depend on any other column
    or row.
    """
    return map_column(utf8(html), _extract_batch, "string")


def extract(html: str) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    return " ".join(line.text for line in select_content_lines(*read_lines(html)))


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        (extract(page.as_py().decode(errors="replace")) for page in pages), pa.string()
    )
