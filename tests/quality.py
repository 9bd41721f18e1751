"""Brute-force baselines and model evaluation metrics, computed without Spark."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from tests.samples import read_rows, read_tokens_by_page


def split_tokens(data_dir: str) -> tuple[list[dict], dict[tuple[int, int], dict]]:
    """Return training tokens, and held-out tokens keyed by (sentence ID, position). Skip null tokens and forms."""
    training, held_out = [], {}
    for sentence in read_rows(data_dir, "tagged_sentences"):
        for position, token in enumerate(sentence["tokens"] or []):
            if token is None or token["form"] is None:
                continue
            if sentence["split_name"] == "train":
                training.append(token)
            else:
                held_out[sentence["sentence_id"], position] = token
    return training, held_out


def most_frequent_tags(
    training: Sequence[dict], held_out: Mapping[tuple, dict]
) -> dict[tuple, str]:
    """Tag each held-out token with its form's most frequent training tag, falling back to the most frequent overall."""
    counts_by_form = defaultdict(Counter)
    overall_counts = Counter()
    for token in training:
        if token["pos_tag"] is not None:
            counts_by_form[token["form"]][token["pos_tag"]] += 1
            overall_counts[token["pos_tag"]] += 1
    return {
        key: most_frequent(counts_by_form.get(token["form"], overall_counts), 1)[0]
        for key, token in held_out.items()
    }


def most_frequent(counts: Counter, limit: int) -> list[str]:
    return sorted(counts, key=lambda item: (-counts[item], item))[:limit]


def count_errors(
    predictions: Mapping[tuple, str], held_out: Mapping[tuple, dict], label_field: str
) -> int:
    return sum(
        token[label_field] not in (None, predictions[key])
        for key, token in held_out.items()
    )


def compute_tfidf_vectors(data_dir: str) -> dict[int, dict[str, float]]:
    """Return L2-normalized TF-IDF vectors, keyed by page ID."""
    term_freqs = {
        page_id: Counter(tokens["summary"] + tokens["body"])
        for page_id, tokens in read_tokens_by_page(data_dir).items()
    }
    doc_freqs = Counter(
        word for word_counts in term_freqs.values() for word in word_counts
    )
    vectors = {}
    for page_id, word_counts in term_freqs.items():
        weights = {
            word: count * math.log((len(term_freqs) + 1) / (doc_freqs[word] + 1))
            for word, count in word_counts.items()
        }
        norm = math.hypot(*weights.values()) or 1.0
        vectors[page_id] = {word: weight / norm for word, weight in weights.items()}
    return vectors


def inner_products(vectors: Sequence[Mapping[str, float]]) -> np.ndarray:
    """Return the Gram matrix of pairwise inner products."""
    postings = defaultdict(dict)
    for row, vector in enumerate(vectors):
        for word, weight in vector.items():
            postings[word][row] = weight
    gram_matrix = np.zeros((len(vectors), len(vectors)))
    for weights in postings.values():
        rows = list(weights)
        values = list(weights.values())
        gram_matrix[np.ix_(rows, rows)] += np.outer(values, values)
    return gram_matrix


def singular_values(vectors: Sequence[Mapping[str, float]], count: int) -> np.ndarray:
    """Return the top `count` singular values of the matrix with `vectors` as rows, zero-padded if needed."""
    values = np.sqrt(np.linalg.eigvalsh(inner_products(vectors)).clip(0))[::-1][:count]
    return np.pad(values, (0, count - len(values)))


def mean_intra_group_similarity(
    groups: Sequence[Sequence[Mapping[str, float]]],
) -> float:
    """Return the mean inner product over all pairs of vectors in the same group, excluding self-pairs."""
    total = 0.0
    for group in groups:
        vector_sum = Counter()
        for vector in group:
            vector_sum.update(vector)
            total -= math.hypot(*vector.values()) ** 2
        total += math.hypot(*vector_sum.values()) ** 2
    return total / sum(len(group) * (len(group) - 1) for group in groups)
