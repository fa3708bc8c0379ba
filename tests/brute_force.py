"""Pure Python reference implementations of the formulas, computed per token and per class."""

import math
from collections import Counter, defaultdict


def split_lines(content):
    return [line.decode() for line in (content or "").encode().splitlines()]


class Counts:
    """Weighted document and term counts per class."""

    def __init__(self, docs=()):
        self.docs = Counter()
        self.terms = defaultdict(Counter)
        for _, label, tokens in docs:
            if label is not None:
                self.add(label, tokens)

    def add(self, label, tokens, weight=1):
        self.docs[label] += weight
        for token in tokens:
            self.terms[label][token] += weight

    def scores(self, tokens, vocabulary_size=None):
        """Return the documented scores, or smooth over a shared vocabulary if its size is given."""
        result = {}
        for label, n_docs in self.docs.items():
            terms = self.terms[label]
            denominator = terms.total() + (vocabulary_size or len(terms))
            if denominator:
                log_likelihood = sum(
                    math.log((terms[token] + 1) / denominator) for token in tokens
                )
                result[label] = math.log(n_docs / self.docs.total()) + log_likelihood
        return result


def winner(scores):
    return min(
        scores, key=lambda label: (-round(scores[label], 6), label), default=None
    )


def log_sum_exp(values):
    max_value = max(values)
    return max_value + math.log(sum(math.exp(value - max_value) for value in values))


def macro_f1(pairs, labels=None):
    """Compute macro F1 of ``(actual, predicted)`` pairs over the actual labels, with 0/0 as 0."""
    labels = labels or {actual for actual, _ in pairs}
    true_positives = Counter(
        actual for actual, predicted in pairs if actual == predicted
    )
    label_counts = Counter(label for pair in pairs for label in pair)
    return sum(
        2 * true_positives[label] / label_counts[label]
        for label in labels
        if true_positives[label]
    ) / len(labels)
