"""Self-training on unlabelled documents, using confident predictions as pseudo-labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import margin
from termtally.operators.counting import (
    add_tallies,
    filter_labelled,
    count_docs_and_terms,
)
from termtally.operators.joins import broadcast_if_small
from termtally.operators.model import Model
from termtally.operators.prediction import with_best_class, scorer_for
from termtally.operators.reuse import materialize


def self_train(
    model: Model, unlabelled: DataFrame, min_margin: float = 5.0, max_rounds: int = 5
) -> tuple[Model, DataFrame]:
    """Return the updated model and pseudo-labels: ``doc_id``, ``adopted_round``, ``adopted_label``.

    Each round scores the remaining documents and permanently labels those whose top class leads
    by at least ``min_margin``. Only these documents are counted and added to the model's counts.
    Training stops early if a round labels nothing. Tokens are checkpointed once; each round
    checkpoints only ids and labels for its documents.
    """
    model.require_plain("self-training")
    docs = remaining = materialize(unlabelled.select("doc_id", "tokens"))
    pseudo_labels = docs.limit(0).selectExpr(
        "doc_id", "bigint(NULL) AS adopted_round", "string(NULL) AS adopted_label"
    )
    is_confident = F.coalesce(margin(F.col("scores")) >= min_margin, F.lit(True))
    label = F.when(is_confident, F.col("predicted")).alias("label")
    for round_number in range(1, max_rounds + 1):
        scored = with_best_class(scorer_for(model).score(remaining))
        new_labels = filter_labelled(materialize(scored.select("doc_id", label)))
        if new_labels.isEmpty():
            break
        pseudo_labels = pseudo_labels.union(
            new_labels.select("doc_id", F.lit(round_number), "label")
        )
        new_labels = broadcast_if_small(new_labels)
        remaining = remaining.join(new_labels, "doc_id", "left_anti")
        labelled = docs.join(new_labels, "doc_id")
        counts = add_tallies(
            model.to_tally(), count_docs_and_terms(model.preset.training_view(labelled))
        )
        model = Model.from_tally(materialize(counts), model.preset)
    return model, pseudo_labels
