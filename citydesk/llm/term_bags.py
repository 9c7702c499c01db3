"""Executor-side helpers for lexical search: query term counting and BM25 scoring."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terms consist of ASCII letters, digits and non-ASCII bytes. Any other byte is a delimiter.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# One (term id, term weight * query term frequency) pair per distinct query term.
WeightedQuery = Sequence[tuple[int, int]]


def tokenize_terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def count_vocabulary_terms(
    texts: pa.Array, vocabulary: Mapping[bytes, int]
) -> pa.StructArray:
    """Return each text's total `n_terms`, its sorted vocabulary `terms` and their `counts`."""
    lengths, terms, counts = [], [], []
    for text in texts:
        tokens = tokenize_terms(text.as_py())
        term_counts = Counter(map(vocabulary.get, tokens))
        term_counts.pop(None, None)
        lengths.append(len(tokens))
        terms.append(sorted(term_counts))
        counts.append([term_counts[term] for term in terms[-1]])
    int_list_type = pa.list_(pa.int32())
    columns = (
        pa.array(lengths, pa.int64()),
        pa.array(terms, int_list_type),
        pa.array(counts, int_list_type),
    )
    return pa.StructArray.from_arrays(columns, ["n_terms", "terms", "counts"])


class _InvertedIndex:
    """Per-batch index mapping each term to its document classes and saturated term frequencies."""

    def __init__(self, classes: pa.RecordBatch, saturation_tenths: int):
        terms = classes["terms"].flatten().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        counts = classes["counts"].flatten().to_numpy()[term_order].astype(np.int64)
        self._n_classes = classes.num_rows
        self._holders = pc.list_parent_indices(classes["terms"]).to_numpy()[term_order]
        scaled_norms = saturation_tenths * classes["norm"].to_numpy()[self._holders]
        self._strengths = 1_000_000_000 * counts // (1000 * counts + scaled_norms)
        unique_terms, starts, sizes = np.unique(
            terms[term_order], return_index=True, return_counts=True
        )
        self._spans = dict(
            zip(unique_terms.tolist(), map(slice, starts, starts + sizes))
        )

    def scores(self, query: WeightedQuery) -> np.ndarray:
        scores = np.zeros(self._n_classes, np.int64)
        for term, weight in query:
            if span := self._spans.get(term):
                scores[self._holders[span]] += weight * self._strengths[span]
        return scores


def select_top_k_candidates(
    batches: Iterable[pa.RecordBatch],
    queries: Mapping[int, WeightedQuery],
    top_k: int,
    saturation_tenths: int,
) -> Iterator[pa.RecordBatch]:
    """Score every document class for each `query_no` and yield those that may rank in its top k.

    A document can rank in the top k only if the first of its class's `members` does. Each batch
    therefore emits at most `top_k` classes per query, pruning any that score below the k-th best
    score of an earlier batch.
    """
    score_thresholds = dict.fromkeys(queries, 1)
    for batch in batches:
        classes = batch.take(
            pc.array_sort_indices(pc.list_element(batch["members"], 0))
        )
        postings = _InvertedIndex(classes, saturation_tenths)
        query_nos = []
        selected_indices = []
        selected_scores = []
        for query_no, query in queries.items():
            scores = postings.scores(query)
            candidates = np.flatnonzero(scores >= score_thresholds[query_no])
            top_indices = candidates[
                np.argsort(-scores[candidates], kind="stable")[:top_k]
            ]
            if len(top_indices) == top_k:
                score_thresholds[query_no] = scores[top_indices[-1]]
            query_nos.append(np.full(len(top_indices), query_no, np.int64))
            selected_indices.append(top_indices)
            selected_scores.append(scores[top_indices])
        yield pa.record_batch(
            {
                "query_no": np.concatenate(query_nos),
                "score": np.concatenate(selected_scores),
                "members": classes["members"].take(np.concatenate(selected_indices)),
            }
        )
