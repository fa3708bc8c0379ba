"""Check reports and validation queries against pure-Python reference implementations."""

import hashlib
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, product
from statistics import fmean

import pytest

from tests.brute_force import Counts, split_lines, log_sum_exp, winner
from tests.comparing import assert_rows
from tests.queries import QUERIES
from tests.samples import make_edge_case_tables, write_data_folder

TABLES = make_edge_case_tables()
ALL_TEST = [(i, label, split_lines(text)) for i, label, text in TABLES["test_docs"]]
TEST = [doc for doc in ALL_TEST if doc[1] is not None]
TRAIN = [
    (i, label, split_lines(text))
    for i, label, text in TABLES["train_docs"]
    if label is not None
]
INCOMING = {
    i: (received, split_lines(text))
    for i, _, _, received, text in TABLES["incoming_docs"]
}
MODEL = Counts(TRAIN)
POOLED = sum(MODEL.terms.values(), Counter())
SCORED = [(i, label, MODEL.scores(tokens)) for i, label, tokens in TEST]
CANDIDATES = list(MODEL.scores([]))


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def posterior(scores, label):
    return math.exp(scores[label] - log_sum_exp(scores.values()))


def rank_top_k(values, k):
    """Return the top k as (rank, key, value), breaking ties at six decimals by ascending key."""
    ordered = sorted(values.items(), key=lambda entry: (-round(entry[1], 6), entry[0]))
    return [(rank, *entry) for rank, entry in enumerate(ordered[:k], 1)]


def n_correct(score_fn, docs=TEST):
    return sum(winner(score_fn(tokens)) == label for _, label, tokens in docs)


def compute_class_scores(doc_counts, terms, denominators, alpha=1):
    def score_tokens(tokens):
        return {
            label: math.log(doc_counts[label] / doc_counts.total())
            + sum(
                math.log((terms[label].get(t, 0) + alpha) / denominator) for t in tokens
            )
            for label, denominator in denominators.items()
            if denominator
        }

    return score_tokens


def group_shuffled_docs_by_class():
    shuffled = sorted(
        TRAIN, key=lambda doc: hashlib.md5(f"42:{doc[0]}".encode()).hexdigest()
    )
    return group_by_key((doc[1], doc) for doc in shuffled).values()


def group_corpus_by_class():
    files = [(path.split("/"), text) for path, text in TABLES["corpus_files"]]
    return group_by_key(
        (tuple(parts[:2]), split_lines(text))
        for parts, text in files
        if len(parts) == 3 and all(part and part[0] not in "_." for part in parts)
    )


def class_auc():
    for label in CANDIDATES:
        margins = group_by_key(
            (
                actual == label,
                round(s[label] - max(v for c, v in s.items() if c != label), 6),
            )
            for _, actual, s in SCORED
        )
        pair_scores = [
            (a > b) + (a == b) / 2 for a, b in product(margins[True], margins[False])
        ]
        yield label, len(margins[True]), len(margins[False]), ratio(
            sum(pair_scores), len(pair_scores)
        )


def calibration_bins():
    results = [
        (posterior(s, winner(s)), winner(s) == actual) for _, actual, s in SCORED
    ]
    for bin_id, rows in group_by_key(
        (min(round(r[0] * 1e6) // 10**5, 9), r) for r in results
    ).items():
        yield bin_id, len(rows), *map(fmean, zip(*rows))


def precision_recall_by_threshold():
    for label, percent in product(CANDIDATES, (0, 60, 80, 90, 95, 99)):
        accepted = [
            actual
            for _, actual, s in SCORED
            if winner(s) == label and round(posterior(s, label), 6) >= percent / 100
        ]
        tp = accepted.count(label)
        support = sum(doc[1] == label for doc in TEST)
        yield label, percent, len(accepted), tp, ratio(tp, len(accepted)), ratio(
            tp, support
        )


def worst_errors():
    for label in CANDIDATES:
        errors = {i: s for i, actual, s in SCORED if actual == label != winner(s)}
        margins = {i: s[winner(s)] - s[label] for i, s in errors.items()}
        for rank, i, _ in rank_top_k(margins, 10):
            yield label, rank, i, winner(errors[i]), errors[i][
                winner(errors[i])
            ], errors[i][label]


def accuracy_by_length():
    length_bins = group_by_key(
        (doc[2] and 2 ** int(math.log2(len(doc[2]))) or 0, doc) for doc in TEST
    )
    for min_length, docs in length_bins.items():
        correct = n_correct(MODEL.scores, docs)
        yield min_length, len(docs), correct, correct / len(docs)


def unseen_term_rates():
    for label, texts in group_by_key(
        (label, tokens) for _, label, tokens in TEST
    ).items():
        tokens = [token for text in texts for token in text]
        n_class_oov = sum(token not in MODEL.terms.get(label, ()) for token in tokens)
        n_oov = sum(token not in POOLED for token in tokens)
        n_all_oov_docs = sum(
            bool(text) and POOLED.keys().isdisjoint(text) for text in texts
        )
        yield label, len(texts), len(tokens), n_class_oov, n_oov, ratio(
            n_oov, len(tokens)
        ), n_all_oov_docs


def cross_validate():
    assignments = [
        (rank % 5, doc)
        for docs in group_shuffled_docs_by_class()
        for rank, doc in enumerate(docs)
    ]
    for fold in range(5):
        model = Counts(doc for doc_fold, doc in assignments if doc_fold != fold)
        pairs = [
            (doc[1], winner(model.scores(doc[2])))
            for doc_fold, doc in assignments
            if doc_fold == fold
        ]
        actual, predicted = map(Counter, zip(*pairs))
        for label in MODEL.docs:
            yield fold, label, actual[label], predicted[label], pairs.count(
                (label, label)
            )


def daily_test_then_train():
    sorted_reviews = sorted(
        TABLES["doc_reviews"], key=lambda review: (review[3], review[0])
    )
    latest_reviews = {
        i: (label, reviewed_at) for _, i, label, reviewed_at in sorted_reviews
    }
    stories = [
        (
            INCOMING[i][0].date(),
            max(INCOMING[i][0], reviewed_at).date(),
            (i, label, INCOMING[i][1]),
        )
        for i, (label, reviewed_at) in latest_reviews.items()
        if i in INCOMING and label is not None
    ]
    for day, docs in group_by_key((day, doc) for day, _, doc in stories).items():
        train_docs = [doc for _, available_on, doc in stories if available_on < day]
        yield day, len(train_docs), len(docs), n_correct(
            Counts(train_docs).scores, docs
        )


def learning_curve():
    for percent in (5, 10, 25, 50, 100):
        sample = [
            doc
            for docs in group_shuffled_docs_by_class()
            for doc in docs[: len(docs) * percent // 100]
        ]
        yield percent, len(sample), len(TEST), n_correct(Counts(sample).scores)


def smoothing_sweep():
    correct = {}
    for alpha in (0.01, 0.1, 0.5, 1.0, 2.0, 5.0):
        denominators = {
            c: terms.total() + alpha * len(terms) for c, terms in MODEL.terms.items()
        }
        correct[alpha] = n_correct(
            compute_class_scores(MODEL.docs, MODEL.terms, denominators, alpha)
        )
    return [
        (alpha, len(TEST), n, alpha == winner(correct)) for alpha, n in correct.items()
    ]


def pruning_sweep():
    for min_count in (1, 2, 5, 10):
        pruned = {
            c: {t: n for t, n in counts.items() if n >= min_count}
            for c, counts in MODEL.terms.items()
        }
        denominators = {
            label: sum(terms.values()) + len(terms) for label, terms in pruned.items()
        }
        correct = n_correct(compute_class_scores(MODEL.docs, pruned, denominators))
        yield min_count, sum(map(len, pruned.values())), len(TEST), correct


def compare_presets():
    labels = {label for label, _ in TABLES["class_list"]}
    predictions = {}
    test = [doc for doc in TEST if doc[1] in labels]
    for drop_first, truncate, add_docs in product([False, True], repeat=3):
        model = Counts(
            (i, c, tokens[drop_first:]) for i, c, tokens in TRAIN if c in labels
        )
        terms = {c: sorted(model.terms[c].items()) for c in model.docs}
        smoothing = {c: model.docs[c] if add_docs else len(terms[c]) for c in terms}
        denominators = {c: model.terms[c].total() + smoothing[c] for c in terms}
        lookup = {
            c: {t.split("-")[0] if truncate else t: n for t, n in terms[c]}
            for c in terms
        }
        scores = compute_class_scores(model.docs, lookup, denominators)
        predictions[drop_first, truncate, add_docs] = [
            winner(scores(doc[2])) for doc in test
        ]
    for flags, predicted in predictions.items():
        correct = sum(label == doc[1] for label, doc in zip(predicted, test))
        changed = sum(
            a != b for a, b in zip(predicted, predictions[False, False, False])
        )
        yield *flags, len(test), correct, changed


def predict_complement():
    complements = {label: POOLED - MODEL.terms[label] for label in CANDIDATES}
    for i, actual, tokens in ALL_TEST:
        in_vocab = [token for token in tokens if token in POOLED]
        scores = {
            label: -math.fsum(
                math.log((counts[t] + 1) / (counts.total() + len(POOLED)))
                for t in in_vocab
            )
            for label, counts in complements.items()
        }
        yield i, actual, winner(scores), scores[winner(scores)]


def top_classes_with_posteriors():
    for i, (_, tokens) in INCOMING.items():
        scores = MODEL.scores(tokens)
        for rank, label, _ in rank_top_k(scores, 3):
            probability = posterior(scores, label)
            yield i, rank, label, probability if probability >= 1e-12 else 0.0


def select_terms_chi_square():
    presence = Counts((i, label, set(tokens)) for i, label, tokens in TRAIN)
    doc_freq = sum(presence.terms.values(), Counter())
    n = len(TRAIN)
    for label, terms in presence.terms.items():
        values = {}
        for term, a in terms.items():
            b = doc_freq[term] - a
            c = presence.docs[label] - a
            d = n - a - b - c
            if a * d > b * c:
                values[term] = (
                    n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
                )
        for rank, term, value in rank_top_k(values, 100):
            yield label, rank, term, terms[term], value


def distinctive_terms():
    def log_likelihood(counts, term):
        return math.log((counts[term] + 1) / (counts.total() + len(POOLED)))

    for label, class_counts in MODEL.terms.items():
        complement = POOLED - class_counts
        log_ratios = {
            term: log_likelihood(class_counts, term) - log_likelihood(complement, term)
            for term in class_counts
        }
        for rank, term, value in rank_top_k(log_ratios, 20):
            yield label, rank, term, class_counts[term], value


def class_similarity():
    classes = {
        key: Counter(sum(texts, [])) for key, texts in group_corpus_by_class().items()
    }
    for (key_a, a), (key_b, b) in combinations(sorted(classes.items()), 2):
        if key_a[0] == key_b[0] and a and b:
            overlaps = [min(a[term] / a.total(), b[term] / b.total()) for term in a & b]
            yield *key_a, key_b[1], len(overlaps), math.fsum(overlaps)


def corpus_profile():
    classes = group_corpus_by_class()
    for key, texts in classes.items():
        terms = Counter(sum(texts, []))
        n_taxonomy_docs = sum(
            len(docs) for other, docs in classes.items() if other[0] == key[0]
        )
        sizes = len(texts), texts.count([]), terms.total(), len(terms)
        tail_stats = list(terms.values()).count(1), max(map(len, texts))
        yield *key, key[::-1] in TABLES["class_list"], *sizes, *tail_stats, len(
            texts
        ) / n_taxonomy_docs


def split_summary():
    train, test = (
        group_by_key((label, i) for i, label, _ in docs) for docs in (TRAIN, TEST)
    )
    for label in {*train, *test}:
        a, b = train[label], test[label]
        yield label, len(a), len(b), len({*a} & {*b}), len(a) / len(a + b)


def macro_metrics():
    pairs = [(actual, winner(scores)) for _, actual, scores in SCORED]
    actual, predicted = map(Counter, zip(*pairs))
    assert actual["UNTRAINED"] and not predicted["UNTRAINED"]
    class_counts = [
        (pairs.count((c, c)), predicted[c], actual[c]) for c in {*MODEL.docs, *actual}
    ]
    metrics = [
        (tp / p, tp / a, 2 * tp / (p + a)) if tp else (0, 0, 0)
        for tp, p, a in class_counts
    ]
    yield len(class_counts), None, None, None, *map(fmean, zip(*metrics))


DEFINITIONS = {
    name: function for name, function in globals().items() if name in QUERIES
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the checks in a thread pool, since on small tables they mostly wait for Spark."""
    data_dir = str(write_data_folder(tmp_path_factory.mktemp("awkward"), TABLES))

    def check_query(name):
        assert_rows(QUERIES[name](spark, data_dir), DEFINITIONS[name]())

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in DEFINITIONS}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_implementation(outcomes, name):
    outcomes[name].result()
