"""Main text extraction from web pages by scoring each page's DOM tree. Requires no shuffle."""

from pyspark.sql import DataFrame

from hourahead.llm.documents import apply_kernel, valid_utf8_text
from hourahead.llm.kernels.main_text import extract_article_texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`: the article extracted from `html`, including headings, lists, quotes and tables.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed
    to one space, and blocks are joined in document order with a blank line. Malformed or truncated
    markup is parsed on a best-effort basis. The text is empty if `html` is null, empty or has no
    article. An `article` or `main` element with a title and prose takes precedence over longer text
    outside it. If two containers have the same score, the earlier one is used.
    """
    return pages.withColumn(
        "text",
        apply_kernel(lambda: extract_article_texts, valid_utf8_text("html"), "string"),
    )
