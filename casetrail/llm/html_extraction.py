"""Extract the main text of web pages by removing site-specific boilerplate.

Each page is a token sequence, with one token per text block and its enclosing markup. A suffix
array over a host's sequences finds long substrings shared by distinct pages. Blocks they cover are
removed if they belong to the site's template, and the unique runs between them are kept.

Only hashes are sorted, using range partitioning, so a host of any size is compared as a whole. The
text is shuffled once, compressed, to join it with the list of blocks to keep.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    expr,
    transform,
    xxhash64,
)

from casetrail.llm.batches import flat_map_texts
from casetrail.llm.html_blocks import ARTICLE, UNMARKED, extract_blocks
from casetrail.llm.suffix_array import find_covered_positions
from casetrail.llm.url_filter import extract_host
from casetrail.skew.joins import SkewJoiner, join_lookup_columns
from casetrail.sources.scratch import materialize, scratch_scope

_TAGS_PER_BLOCK = 2
_OUTLINE = {"tokens": "bigint", "slots": "bigint", "lengths": "int", "roles": "tinyint"}


def extract_main_text(
    pages: DataFrame,
    min_length: int = 8,
    template_share: float = 0.5,
    notice_pages: int = 10,
    use_markup: bool = True,
) -> DataFrame:
    """Return `page_id, url, text, n_blocks, n_boilerplate` for each page (`page_id, url, html`).

    A shared substring must span at least `min_length` words and tags. A block it covers is
    boilerplate if more than `template_share` of the host's pages contain that block, or more than
    that share of the text in its layout slot is covered. Passages shared by a few articles remain.

    Repetition cannot identify comments, rotating ads or the menu of a single-page host. With
    `use_markup`, elements marked up as boilerplate are removed too, and a marked-up article has a
    stricter threshold. It loses only *notices*: covered blocks found on that share of the host's
    pages and on at least `notice_pages` pages. If notices make up half or more of the article, it
    is treated as a duplicate and kept intact.

    Kept blocks are joined by a blank line. Null or empty HTML yields empty text. Duplicate pages
    count once, but duplicate rows are preserved in the output. URLs without a host form one group.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        xxhash64("page_id", "url", "html").alias("row"),
        xxhash64(extract_host("url")).alias("host"),
        col("html").alias("text"),
    )
    with scratch_scope() as retain:
        outlines = materialize(_build_outlines(keyed_pages.drop("url"), use_markup))
        classifications = _classify_blocks(
            materialize(outlines.drop("page_id", "row").dropDuplicates(["page"])),
            min_length,
            template_share,
            notice_pages,
        )
        page_keys = outlines.selectExpr(
            "page_id AS judged_id", "row AS judged_row", "page"
        ).distinct()
        classifications = retain(
            SkewJoiner(page_keys, "page")
            .join(materialize(classifications))
            .drop("page")
        )

    packed = flat_map_texts(keyed_pages.drop("host"), _pack_blocks, "blocks binary")
    join_condition = expr("page_id <=> judged_id AND row = judged_row")
    # Classifications have a row per page, so never broadcast. A shuffle hash join avoids a sort.
    joined = packed.join(classifications.hint("shuffle_hash"), join_condition, "left")
    joined = joined.fillna(0, ["n_blocks", "n_boilerplate"])
    text = arrow_udf(_concat_kept_blocks, "string")("blocks", "kept")
    return joined.select(
        "page_id", "url", text.alias("text"), "n_blocks", "n_boilerplate"
    )


def _build_outlines(df: DataFrame, use_markup: bool) -> DataFrame:
    """Hash each page's blocks. Hashes include the host, so hosts share no tokens or slots."""
    schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in _OUTLINE.items())
    outlines = flat_map_texts(
        df, partial(_outline_batch, use_markup), schema
    ).withColumns(
        {
            name: transform(name, lambda h: xxhash64("host", h))
            for name in ("tokens", "slots")
        }
    )
    return outlines.withColumn("page", xxhash64("host", "tokens", "roles"))


def _classify_blocks(
    outlines: DataFrame, min_length: int, template_share: float, notice_pages: int
) -> DataFrame:
    """Return `page, kept, n_blocks, n_boilerplate` for each distinct page that has text."""
    covered = outlines.join(
        find_covered_positions(outlines, min_length), "page", "left"
    )
    gaps = "transform(covered, (at, i) -> at - coalesce(get(covered, i - 1), -1) - 1)"
    flags = f"flatten(transform({gaps}, gap -> array_append(array_repeat(false, gap), true)))"
    flagged = covered.withColumn("covered", expr(f"coalesce({flags}, array())"))
    blocks = materialize(flagged).selectExpr(
        "host",
        "page",
        "posexplode(arrays_zip(tokens, slots, lengths, roles, covered)) AS (position, block)",
    )
    blocks = blocks.select("host", "page", "position", "block.*").toDF(
        "host", "page", "position", "token", "slot", "length", "role", "is_covered"
    )

    template = materialize(_detect_template(blocks, outlines, template_share))
    enriched = join_lookup_columns(
        blocks.drop("host"), ["token", "slot"], template, "left"
    )
    is_boilerplate = (
        "coalesce(is_covered AND (token_in_template OR slot_in_template), false)"
    )
    is_notice = f"is_covered AND token_pages >= {notice_pages}"
    is_content = f"role = {ARTICLE} OR role = {UNMARKED} AND NOT {is_boilerplate}"
    page_stats = enriched.groupBy("page").agg(
        expr(f"sort_array(collect_list(if({is_content}, position, NULL))) AS main"),
        expr(
            f"collect_list(if({is_notice}, position, NULL)) FILTER (WHERE {is_content}) AS notices"
        ),
        expr(
            f"sum(if({is_notice}, -length, length)) FILTER (WHERE {is_content}) > 0 AS is_original"
        ),
        count("*").alias("n_blocks"),
        expr(f"count_if({is_boilerplate}) AS n_boilerplate"),
    )
    kept = "if(is_original, array_except(main, notices), main) AS kept"
    return page_stats.selectExpr("page", kept, "n_blocks", "n_boilerplate")


def _detect_template(
    blocks: DataFrame, outlines: DataFrame, threshold: float
) -> DataFrame:
    """Return slots whose text is mostly covered, and covered tokens on most of a host's `pages`."""
    slots = blocks.groupBy(col("slot").alias("part")).agg(
        expr("sum(if(is_covered, length, 0)) / sum(length) AS share")
    )
    host_sizes = materialize(
        outlines.groupBy("host").agg(count("*").alias("host_pages"))
    )
    token_pages = blocks.where("is_covered").groupBy("host", "token")
    token_pages = materialize(token_pages.agg(count_distinct("page").alias("pages")))
    tokens = SkewJoiner(token_pages, "host").join(host_sizes)
    tokens = tokens.selectExpr("token AS part", "pages / host_pages AS share", "pages")
    candidates = slots.unionByName(tokens, allowMissingColumns=True)
    return candidates.where(col("share") > threshold).selectExpr(
        "part", "true AS in_template", "pages"
    )


def _outline_batch(
    use_markup: bool, pages: pa.Array
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    blocks_by_page = [extract_blocks(page) for page in pages.to_pylist()]
    blocks = [block for page in blocks_by_page for block in page]
    tokens = [xxhash.xxh3_64_intdigest(block.text, block.slot) for block in blocks]
    columns = [
        np.array(tokens, np.uint64).view(np.int64),
        np.array([block.slot for block in blocks], np.int64),
        np.array(
            [block.text.count(" ") + 1 + _TAGS_PER_BLOCK for block in blocks], np.int32
        ),
        np.array([block.role if use_markup else UNMARKED for block in blocks], np.int8),
    ]
    offsets = np.cumsum([0, *map(len, blocks_by_page)])
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return np.arange(len(pages)), dict(zip(_OUTLINE, list_arrays))


def _pack_blocks(pages: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    compress = zstandard.ZstdCompressor().compress
    texts = (
        "\n".join(block.text for block in extract_blocks(page))
        for page in pages.to_pylist()
    )
    packed = pa.array([compress(text.encode()) for text in texts], pa.binary())
    return np.arange(len(pages)), {"blocks": packed}


def _concat_kept_blocks(packed: pa.Array, kept: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = []
    for page, positions in zip(packed.to_pylist(), kept.to_pylist()):
        blocks = decompress(page).split(b"\n")
        texts.append(b"\n\n".join(blocks[position] for position in positions or []))
    return pa.array(texts, pa.string())
