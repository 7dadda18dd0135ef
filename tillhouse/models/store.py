"""Versioned Spark ML pipelines, one folder per version. Loads use the latest complete version."""

from uuid import uuid4

from pyspark.ml import PipelineModel

from tillhouse.storage.files import Journal
from tillhouse.storage.lake import Lake


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    """Save a fitted pipeline as the latest version of the named model."""
    folder = f"fit-{uuid4().hex[:12]}"
    model.save(lake.path(f"models/{name}/{folder}"))
    journal = _model_journal(lake, name)
    journal.write(journal.last_number() + 1, {"folder": folder})


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest version of the named model."""
    journal = _model_journal(lake, name)
    if not (latest_version := journal.last_number()):
        raise LookupError(f"no model {name} has been saved in {lake.root}")
    return PipelineModel.load(
        lake.path(f"models/{name}/{journal.read(latest_version)['folder']}")
    )


def _model_journal(lake: Lake, name: str) -> Journal:
    return Journal(lake.spark, lake.path(f"models/{name}/_versions"))
