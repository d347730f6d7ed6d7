"""Detect benchmark items in documents, even when numbers, names and units have been substituted.

Each text is tokenized twice: as lowercased words, and as a template with typed placeholders for
numbers, names and units. N-gram windows of both are hashed and joined with the benchmark's windows.
A size-bounded Bloom filter drops nearly all non-matching windows before the shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    struct,
)

from casetrail.llm.batches import flat_map_texts, parent_indices
from casetrail.llm.words import to_numpy_mask, hash_words, make_word_splitter
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.scratch import ScratchTable, materialize, scratch_scope

# English number words, common units, and words that are not names even when capitalized.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_NAMES = (
    """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre gallon pint
    quart cup second minute hour day week month year cent dollar euro rupee degree watt volt joule
    calorie byte acre hectare""".split()
)
UNIT_SYMBOLS = (
    """mm cm km inch inches foot feet ft yd mg kg oz lb lbs ml sec min hr hrs mph kph
    usd eur gbp yen percent kb mb gb tb kw kwh hz""".split()
)
UNIT_LETTERS = "m g l s h".split()
ORDINAL_ENDINGS = "st nd rd th".split()
FUNCTION_WORDS = """a an the this that these those i you he she it we they his her its our their
    there if when then and but or so in on at of for to from by with after before each every all
    how what which who where why is are was were do does did can will find calculate""".split()

# Words that inflect with a name or a number, mapped to their normalized template forms.
TEMPLATE_FORMS = {
    **dict.fromkeys("she him her his hers himself herself".split(), "he"),
    **{f"{name}s": name for name in UNIT_NAMES},
    **{"an": "a", "inches": "inch", "feet": "foot", "lbs": "lb", "hrs": "hr"},
}

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_CAPITALISED = r"^[\p{Lu}\p{Lt}]($|.*\p{Ll})"
_BASE = 0x9E3779B97F4A7C15
_FILTER_WORDS_PER_WINDOW = 8
_MAX_FILTER_WORDS = 1 << 22
_BLOOM_SHIFTS = (40, 46, 52, 58)
_WINDOW_SCHEMA = (
    "hash bigint, is_template boolean, start int, width int, "
    "slots array<struct<is_name: boolean, value: bigint>>"
)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_words: int = 5
) -> DataFrame:
    """Return `doc_id, item_id, verbatim_windows, template_windows` per item found in a document.

    Verbatim matching ignores case and punctuation. Template windows count only if their slots are
    filled consistently across the whole aligned passage: a value repeated in the item must repeat
    in the document, and distinct names must stay distinct. Pronouns, "a" or "an" and unit plurals
    may change to agree with the substituted values.

    An item (`item_id, text`) shorter than `window` words is matched as a whole. A window needs
    `min_words` non-placeholder words to avoid chance matches, so null, empty and very short items
    match nothing. Duplicate rows count once, and null is treated as a regular id.
    """
    read = _Tokenizer()
    with scratch_scope() as retain:
        items = benchmark.select("item_id", "text").distinct()
        extract_windows = partial(_item_windows, read, window, min_words)
        item_windows = ScratchTable(
            flat_map_texts(items, extract_windows, _WINDOW_SCHEMA),
            count=count("*"),
            shapes=collect_set(struct("is_template", "width")),
        )
        shapes = sorted(map(tuple, item_windows.measured["shapes"]))
        probe = partial(
            _probe_bloom_filter,
            read,
            shapes,
            _build_bloom_filter(item_windows.rows, item_windows.measured["count"]),
        )
        candidates = materialize(
            flat_map_texts(docs.select("doc_id", "text"), probe, _WINDOW_SCHEMA)
        )
        item_columns = ["hash", "item_id", "start AS item_start", "slots AS item_slots"]
        return retain(
            _evaluate_matches(
                SkewJoiner(candidates, "hash").join(
                    item_windows.rows.selectExpr(*item_columns)
                )
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return `doc_id, contaminated, n_items, n_windows, item_id` for each row of `docs`.

    `item_id` is the item with the most matching windows (the smallest id breaks ties), or null for
    a clean document. Null and empty texts are clean. Rows with the same id get the same result.
    `options` are passed to `find_overlaps`.
    """
    window_count = greatest("verbatim_windows", "template_windows")
    overlaps = find_overlaps(docs, benchmark, **options).groupBy(
        col("doc_id").alias("found_in")
    )
    overlap_stats = overlaps.agg(
        count("*").alias("n_items"),
        F.sum(window_count).alias("n_windows"),
        F.min(struct(-window_count, "item_id"))["item_id"].alias("item_id"),
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, expr("doc_id <=> found_in"), "left")
        .fillna(0, ["n_items", "n_windows"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "n_windows", "item_id"
        )
    )


def _evaluate_matches(matches: DataFrame) -> DataFrame:
    """Count matching windows in passages with consistent slot substitutions.

    Windows at the same relative offset form one passage. Its aggregation state is bounded by the
    size of the item.
    """
    substitutions = "zip_with(item_slots, slots, (a, b) -> struct(a.is_name, a.value old, b.value new))"
    offset = col("start") - col("item_start")
    passages = matches.groupBy("doc_id", "item_id", "is_template", offset).agg(
        collect_set("item_start").alias("starts"),
        expr(f"array_distinct(flatten(collect_set({substitutions}))) AS fillings"),
    )
    consistent = passages.withColumn(
        "names", expr("filter(fillings, f -> f.is_name)")
    ).where(
        "size(array_distinct(fillings.old)) = size(fillings) "
        "AND size(array_distinct(names.new)) = size(names)"
    )
    windows = consistent.select(
        "doc_id", "item_id", "is_template", explode("starts")
    ).distinct()
    return windows.groupBy("doc_id", "item_id").agg(
        expr("count_if(NOT is_template) AS verbatim_windows"),
        expr("count_if(is_template) AS template_windows"),
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each hash sets a few bits of one 64-bit word.

    A saturated filter gives more false positives, but never false negatives.
    """
    size = min(
        1 << (num_windows * _FILTER_WORDS_PER_WINDOW).bit_length(), _MAX_FILTER_WORDS
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    nonzero_words = (
        windows.groupBy(expr(f"hash & {size - 1}"))
        .agg(expr(f"bit_or({bitmask})"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint64)


@dataclass
class _TokenBatch:
    """Flattened tokens for a batch of texts, each with a comparison hash, a kind and a value."""

    is_template: bool
    tokens: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self._sums = np.append(
            np.uint64(0), np.cumsum(self.tokens * self._powers(_BASE))
        )
        self._inverses = self._powers(pow(_BASE, -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.tokens), base, np.uint64))

    def hashes(self, width: int) -> np.ndarray:
        """Return the polynomial rolling hash of every window, including those that span texts."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._inverses[: len(sums)]

    def windows(
        self, starts: np.ndarray, widths: np.ndarray, min_words: int
    ) -> pa.RecordBatch:
        """Return a row per window that fits in one text and has at least `min_words` literals."""
        source_indices = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + widths <= self.offsets[source_indices + 1]
        starts = starts[in_bounds]
        widths = widths[in_bounds]
        source_indices = source_indices[in_bounds]

        slots = np.flatnonzero(self.kinds)
        first_slots = np.searchsorted(slots, starts)
        slot_counts = np.searchsorted(slots, starts + widths) - first_slots
        slot_offsets = np.append(0, np.cumsum(slot_counts))
        slots = slots[
            np.arange(slot_offsets[-1])
            + (first_slots - slot_offsets[:-1])[parent_indices(slot_offsets)]
        ]
        slot_values = pa.StructArray.from_arrays(
            [self.kinds[slots] == _NAME, self.values[slots].view(np.int64)],
            ["is_name", "value"],
        )
        hashes = (self._sums[starts + widths] - self._sums[starts]) * self._inverses[
            starts
        ]
        columns = {
            "origin": source_indices,
            "hash": hashes.view(np.int64) + self.is_template,
            "is_template": np.full(len(starts), self.is_template),
            "start": (starts - self.offsets[source_indices]).astype(np.int32),
            "width": widths.astype(np.int32),
            "slots": pa.ListArray.from_arrays(slot_offsets, slot_values),
        }
        return pa.record_batch(columns).filter(widths - slot_counts >= min_words)


class _Tokenizer:
    """Tokenize a batch of texts into verbatim tokens and template tokens."""

    def __init__(self):
        self._split = make_word_splitter(keep_signs=False)

    def __call__(self, texts: pa.Array) -> tuple[_TokenBatch, _TokenBatch]:
        vocab, indices, offsets = self._split(texts)
        lowercased = pc.utf8_lower(vocab)

        def is_in(words: list[str]) -> np.ndarray:
            return to_numpy_mask(pc.is_in(lowercased, pa.array(words)))

        is_number = to_numpy_mask(pc.utf8_is_numeric(vocab)) | is_in(NUMBER_WORDS)
        is_unit = is_in(
            [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
        )
        is_name = to_numpy_mask(pc.match_substring_regex(vocab, _CAPITALISED))
        conditions = [is_number, is_unit, is_name & ~is_in(FUNCTION_WORDS)]
        kinds = np.select(conditions, [_NUMBER, _UNIT, _NAME], _LITERAL).astype(
            np.uint8
        )[indices]
        vocab_hashes = hash_words(lowercased)
        values = vocab_hashes[indices]
        normalized = _template_hashes(lowercased, vocab_hashes)[indices]

        previous = _previous_kinds(kinds, offsets)
        kinds[(previous == _NUMBER) & is_in(UNIT_LETTERS)[indices]] = _UNIT
        kinds[(previous == _NUMBER) & is_in(ORDINAL_ENDINGS)[indices]] = _NUMBER
        # Merge runs of the same kind into one slot: "Mary Ann", "twenty five", "1,200.50", "3rd".
        run_starts = np.flatnonzero(
            (kinds == _LITERAL) | (kinds != _previous_kinds(kinds, offsets))
        )
        run_positions = np.arange(len(kinds)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(kinds))
        )
        run_hashes = np.add.reduceat(
            normalized * (2 * run_positions + 1).view(np.uint64), run_starts
        )
        placeholders = hash_words(pa.array(["", "<number>", "<name>", "<unit>"]))
        tokens = np.where(
            kinds[run_starts] == _LITERAL, run_hashes, placeholders[kinds[run_starts]]
        )
        return (
            _TokenBatch(False, values, np.zeros_like(kinds), values, offsets),
            _TokenBatch(
                True,
                tokens,
                kinds[run_starts],
                run_hashes,
                np.searchsorted(run_starts, offsets),
            ),
        )


def _template_hashes(words: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return `hashes`, substituting the normalized form's hash for words in `TEMPLATE_FORMS`."""
    form_indices = (
        pc.index_in(words, pa.array(list(TEMPLATE_FORMS))).fill_null(-1).to_numpy()
    )
    return np.where(
        form_indices < 0,
        hashes,
        hash_words(pa.array(TEMPLATE_FORMS.values()))[form_indices],
    )


def _previous_kinds(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the kind of each word's predecessor, or `_LITERAL` at the start of a text."""
    previous = np.append(np.uint8(_LITERAL), kinds)
    previous[offsets] = _LITERAL
    return previous[:-1]


def _item_windows(read: _Tokenizer, window: int, min_words: int, texts: pa.Array):
    batches = []
    for token_batch in read(texts):
        widths = np.minimum(np.diff(token_batch.offsets), window)[
            parent_indices(token_batch.offsets)
        ]
        batches.append(token_batch.windows(np.arange(len(widths)), widths, min_words))
    return _origins_and_columns(batches)


def _probe_bloom_filter(
    read: _Tokenizer, shapes: list[tuple[bool, int]], bloom: np.ndarray, texts: pa.Array
):
    token_batches = read(texts)
    empty = np.empty(0, np.int64)
    batches = [token_batches[0].windows(empty, empty, 0)]
    for is_template, width in shapes:
        hashes = token_batches[is_template].hashes(width) + np.uint64(is_template)
        words = bloom.take((hashes & np.uint64(len(bloom) - 1)).view(np.int64))
        starts = np.flatnonzero(words != 0)
        for shift in _BLOOM_SHIFTS:
            starts = starts[words[starts] >> (hashes[starts] >> shift & 63) & 1 == 1]
        batches.append(
            token_batches[is_template].windows(starts, np.full(len(starts), width), 0)
        )
    return _origins_and_columns(batches)


def _origins_and_columns(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    combined = pa.concat_batches(batches)
    return combined["origin"].to_numpy(), {
        name: combined[name] for name in combined.column_names[1:]
    }
