"""Align the tokens of two tokenizers and count how often their token ids map to each other.

Byte offsets where both an A token and a B token end split a text into *groups*. The last A token
and the last B token of each group form a *link*. Most groups have one token on each side, and the
identity map predicts their B id from the A id alone. These identity links are counted in
vocabulary-sized vectors, so only the links of irregular groups are shuffled as id pairs.

In every link, one token is a suffix of the other. The number of distinct pairs is therefore bounded
by the number of suffixes in the two vocabularies for any corpus, so the counts can be broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.corpus import frugal_steps, whole_text
from plaudit.llm.tokenizer_pair import TokenizerPair, split_words
from plaudit.llm.words import Lists, iter_text_slices, split_batches, utf8_bytes
from plaudit.plans.vectors import sum_over_batches
from plaudit.plans.workspace import materialize

# Each task buffers this many bytes of text and encodes each distinct word in the buffer once.
_BYTES_AT_ONCE = 24 << 20


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids``, ``n_groups``, ``groups`` and ``links`` per row.

    Tokenizer A encodes the text with a leading space, which tokenizer B adds itself. Neither adds
    special tokens, and special token strings are treated as plain text. ``groups`` formats the ids
    as ``a1,a2|b1;a3|b2,b3``. ``links`` is the packed input for ``count_links`` and
    ``score_links``. No shuffle is required.

    A text yields no tokens if it is null or empty, or if either tokenizer does not reproduce it
    byte for byte. Texts are never truncated. Duplicate rows and null ids are preserved, other
    columns are ignored, and an empty input returns no rows.
    """
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(pair)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in _coalesce_batches(batches):
            # Append a placeholder word so that the dictionary is never empty.
            chunks = [
                *(words.values for _, words in buffered),
                pa.array([""], pa.large_string()),
            ]
            encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
            parts = (
                encoded.dictionary[part]
                for part in iter_text_slices(encoded.dictionary)
            )
            word_lookup = pa.concat_batches(
                [_align_words(part, broadcast_pair.value) for part in parts]
            )
            offset = 0
            for doc_ids, words in buffered:
                aligned_words = word_lookup.take(
                    encoded.indices[offset : offset + len(words.values)]
                )
                offset += len(aligned_words)
                yield _concat_word_alignments(
                    aligned_words, words.offsets.to_numpy()
                ).add_column(0, "doc_id", doc_ids)

    texts = docs.select("doc_id", whole_text().alias("text"))
    schema = f"""{texts.drop("text").schema.toDDL()}, a_ids array<int>, b_ids array<int>,
                 n_groups long, groups string, links struct<same: binary, irregular: binary>"""
    return texts.mapInArrow(align_batches, schema)


def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return the link count ``n`` per ``a_id`` and ``b_id`` over all rows, including duplicates.

    ``aligned`` needs the ``links`` column from ``align_tokens``. It is scanned twice, so it should
    be materialized.
    """
    n_a, n_b = len(pair.a_bytes), len(pair.b_bytes)
    id_dtype, pair_dtype = _get_packed_dtypes(pair)

    def count_identity(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(_unpack_lists(batch["same"], id_dtype).values, minlength=n_a)

    def count_irregular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(
                _unpack_lists(batch["irregular"], pair_dtype).values, return_counts=True
            )
            a_ids, b_ids = (ids.astype(np.int32) for ids in np.divmod(keys, n_b))
            yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "n": counts})

    spark = aligned.sparkSession
    schema = "a_id int, b_id int, n long"
    with frugal_steps(spark):
        n_identity = sum_over_batches(
            aligned.select("links.same"), count_identity, np.zeros(n_a, np.int64)
        )
        seen_ids = np.flatnonzero(n_identity)
        identity_counts = pa.table(
            {"a_id": seen_ids, "b_id": pair.same[seen_ids], "n": n_identity[seen_ids]}
        )
        partial_counts = aligned.select("links.irregular").mapInArrow(
            count_irregular, schema
        )
        irregular_counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("n").alias("n")
        )
        return materialize(
            irregular_counts.union(
                spark.createDataFrame(identity_counts, schema).coalesce(1)
            )
        )


def score_links(
    aligned: DataFrame, counts: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Replace each row's ``links`` with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one for its B id, including ties.
    ``count_sum`` sums the counts of all links. A pair missing from ``counts`` has a count of 0 and
    does not contribute to ``n_best``.
    """
    n_a, n_b = len(pair.a_bytes), len(pair.b_bytes)
    id_dtype, pair_dtype = _get_packed_dtypes(pair)
    sorted_counts = (
        counts.selectExpr(f"a_id * {n_b}L + b_id AS key", "n").toArrow().sort_by("key")
    )
    keys, pair_counts = (column.to_numpy() for column in sorted_counts)
    a_ids, b_ids = np.divmod(keys, n_b)
    max_counts = np.zeros(n_b, dtype=np.int64)
    np.maximum.at(max_counts, b_ids, pair_counts)

    # The last element of each metric array is the default for unknown pairs.
    identity_index = np.full(n_a, len(keys))
    is_identity = pair.same[a_ids] == b_ids
    identity_index[a_ids[is_identity]] = np.flatnonzero(is_identity)
    metrics = {
        "n_best": np.append(pair_counts == max_counts[b_ids], 0),
        "count_sum": np.append(pair_counts, 0),
    }
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(
        (identity_index, keys.astype(pair_dtype), metrics)
    )

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def score_batch(packed_identity: pa.Array, packed_irregular: pa.Array) -> pa.Array:
        index_by_id, pair_keys, metric_arrays = broadcast_lookup.value
        identity = _unpack_lists(packed_identity, id_dtype)
        irregular = _unpack_lists(packed_irregular, pair_dtype)
        pair_indices = pc.index_in(
            pa.array(irregular.values), pa.array(pair_keys)
        ).fill_null(len(pair_keys))
        lookups = [
            (index_by_id[identity.values], identity.bounds),
            (pair_indices.to_numpy(), irregular.bounds),
        ]
        columns = {"n_links": identity.sizes() + irregular.sizes()}
        for name, values in metric_arrays.items():
            columns[name] = sum(
                Lists(values[indices], bounds).sums() for indices, bounds in lookups
            )
        return pa.record_batch(columns).to_struct_array()

    scored = aligned.withColumn("links", score_batch("links.same", "links.irregular"))
    with frugal_steps(aligned.sparkSession):
        result = materialize(scored.selectExpr("* EXCEPT (links)", "links.*"))
    broadcast_lookup.destroy()
    return result


def _get_packed_dtypes(pair: TokenizerPair) -> tuple[np.dtype, np.dtype]:
    """Return the smallest dtypes for an A id and for a pair encoded as ``a_id * n_b + b_id``."""
    n_a, n_b = len(pair.a_bytes), len(pair.b_bytes)
    return np.min_scalar_type(n_a), np.min_scalar_type(n_a * n_b)


def _unpack_lists(packed: pa.Array, dtype: np.dtype) -> Lists:
    data, bounds = utf8_bytes(packed)
    return Lists(data.view(dtype), bounds // dtype.itemsize)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, pa.Array]]]:
    """Buffer consecutive small batches and yield them as lists of (document ids, words)."""
    buffered, n_bytes = [], 0
    for batch in split_batches(batches):
        # Copy the ids so that the source batch can be freed.
        buffered.append(
            (pa.concat_arrays([batch["doc_id"]]), split_words(batch["text"]))
        )
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_AT_ONCE:
            yield buffered
            buffered.clear()
            n_bytes = 0
    if buffered:
        yield buffered


def _align_words(words: pa.Array, pair: TokenizerPair) -> pa.RecordBatch:
    """Return the token ids, groups and links of each word.

    Both tokenizers end a token at every word boundary, so no group spans multiple words.
    """
    a_ids, b_ids, is_exact = pair.encode(words.to_pylist())
    word_bounds = np.append(0, np.cumsum(utf8_bytes(words).sizes() * is_exact))
    a_ends = np.cumsum(pair.a_lengths[a_ids])
    b_ends = np.cumsum(pair.b_lengths[b_ids])
    group_ends, last_a, last_b = np.intersect1d(
        a_ends, b_ends, assume_unique=True, return_indices=True
    )

    def group_by_word(values: np.ndarray | pa.Array, ends: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(
            np.searchsorted(ends, word_bounds, "right"), values
        )

    def format_ids(ids: np.ndarray, last_indices: np.ndarray) -> pa.Array:
        id_strings = pa.array(ids).cast(pa.string())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(np.append(0, last_indices + 1), id_strings),
            ",",
        )

    groups = pc.binary_join_element_wise(
        format_ids(a_ids, last_a), format_ids(b_ids, last_b), "|"
    )
    id_dtype, pair_dtype = _get_packed_dtypes(pair)
    linked_a, linked_b = a_ids[last_a], b_ids[last_b]
    is_identity = pair.same[linked_a] == linked_b
    keys = linked_a.astype(np.int64) * len(pair.b_bytes) + linked_b
    return pa.record_batch(
        {
            "is_exact": is_exact,
            "a_ids": group_by_word(a_ids, a_ends),
            "b_ids": group_by_word(b_ids, b_ends),
            "groups": pc.binary_join(group_by_word(groups, group_ends), ";"),
            "same": group_by_word(
                linked_a[is_identity].astype(id_dtype), group_ends[is_identity]
            ),
            "irregular": group_by_word(
                keys[~is_identity].astype(pair_dtype), group_ends[~is_identity]
            ),
        }
    )


def _concat_word_alignments(
    words: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Concatenate word alignments per text. The result is empty if any word is inexact."""
    inexact = Lists(~words["is_exact"].to_numpy(zero_copy_only=False), bounds)
    if inexact.values.any():
        keep_mask = np.repeat(inexact.sums() == 0, inexact.sizes())
        words, bounds = words.filter(keep_mask), inexact.where(keep_mask).bounds

    def group_by_text(name: str) -> Lists:
        return Lists(
            words[name].values.to_numpy(), words[name].offsets.to_numpy()[bounds]
        )

    links = {name: group_by_text(name) for name in ("same", "irregular")}
    return pa.record_batch(
        {
            "a_ids": group_by_text("a_ids").to_arrow(),
            "b_ids": group_by_text("b_ids").to_arrow(),
            "n_groups": sum(lists.sizes() for lists in links.values()),
            "groups": pc.binary_join(
                pa.LargeListArray.from_arrays(bounds, words["groups"]), ";"
            ),
            "links": pc.make_struct(
                *(lists.packed() for lists in links.values()), field_names=links
            ),
        }
    )
