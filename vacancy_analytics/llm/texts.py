"""Small helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.session import staged

#: Name of the row number that ``numbered`` adds; an input column of that name is set aside until ``chosen``.
ROW = "__row"
_INPUT_ROW = "__row_of_input"
#: A group with more than one in this many rows is common; so there are fewer common groups than this.
COMMON_SHARE = 10_000
_SPACE = re.compile(rb"[ \t-\r]")


def word_blocks(text: str, overlap: int, block_bytes: int = 4 << 20) -> Iterator[tuple[list[bytes], bool]]:
    """Lower-cased (A-Z only) words of ``text`` in blocks, and whether a block is the last.

    Words are runs of anything but ASCII white space.  Each block begins with
    the last ``overlap`` words of the one before, so no word sequence of up to
    ``overlap + 1`` words is missed or seen twice, however long the text is.
    """
    data, at, held = text.encode(), 0, []
    while True:
        cut = _SPACE.search(data, at + block_bytes)
        end = cut.start() if cut else len(data)
        words = held + data[at:end].lower().split()
        yield words, cut is None
        if cut is None:
            return
        held, at = words[-overlap:] if overlap else [], end


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once with a unique number for each row, so that rows can be chosen exactly.

    Ids may be null or repeated; this number is neither.
    """
    return staged(docs.withColumnRenamed(ROW, _INPUT_ROW).withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def chosen(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``numbered`` documents whose number is in ``rows``, without the number."""
    return docs.join(rows.select(ROW), ROW, "left_semi").drop(ROW).withColumnRenamed(_INPUT_ROW, ROW)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, common_share: int = COMMON_SHARE) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each ``key`` and its number of rows in ``members``.

    The rows of common groups stay where they are and get theirs by broadcast, so that
    no task gathers a group; fewer than ``common_share`` groups can be that large.
    """
    common = groups.where(F.col(members) > rows.count() / common_share)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(others.join(groups, key))
