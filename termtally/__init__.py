"""Text classification on Spark, with models stored as plain tables of term counts."""

from termtally.errors import InputError, ModelError, OutputError, TermTallyError
from termtally.jobs.evaluation import Report
from termtally.operators.corpus import select_classes, with_tokens
from termtally.operators.model import COMPAT, DOCUMENTED, Model, Preset, train
from termtally.operators.prediction import classify, predict, scorer_for
from termtally.operators.splitting import stratified_split, train_and_test
from termtally.session import build_session
from termtally.sources.corpus import open_corpus, read_documents
from termtally.sources.models import load_model, save_model
from termtally.sources.scorers import load_scorer, save_scorer
from termtally.sources.trees import open_tree

__all__ = [
    "COMPAT",
    "DOCUMENTED",
    "InputError",
    "Model",
    "ModelError",
    "OutputError",
    "Preset",
    "Report",
    "TermTallyError",
    "build_session",
    "classify",
    "load_model",
    "load_scorer",
    "open_corpus",
    "open_tree",
    "predict",
    "read_documents",
    "save_model",
    "save_scorer",
    "scorer_for",
    "select_classes",
    "stratified_split",
    "train",
    "train_and_test",
    "with_tokens",
]
