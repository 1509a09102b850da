"""Training results and their persistence."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from tallyhouse.operators.frames import report_frame
from tallyhouse.session import run_concurrently

log = logging.getLogger(__name__)


class Quality(NamedTuple):
    """An evaluation metric for the model and its baseline. A value is None if it cannot be computed."""

    metric: str
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Fitted:
    """A model's `predictions`, named artifacts (`parts`: MLlib models or parameter tables) and `quality` metrics."""

    predictions: DataFrame
    parts: Mapping[str, MLWritable | DataFrame]
    quality: Sequence[Quality]

    def save(self, output_dir: str) -> "Fitted":
        """Write each artifact to `<output_dir>/<name>` and the metrics to `<output_dir>/quality`, tables as Parquet."""
        spark = self.predictions.sparkSession
        artifacts = {
            **self.parts,
            "quality": report_frame(spark, Quality, self.quality).coalesce(1),
        }

        def save_artifact(name: str) -> None:
            if isinstance(artifacts[name], DataFrame):
                artifacts[name].write.parquet(f"{output_dir}/{name}")
            else:
                artifacts[name].save(f"{output_dir}/{name}")

        run_concurrently(spark, save_artifact, artifacts)
        for metric in self.quality:
            log.info("%s: %s is %s, against %s for the baseline", output_dir, *metric)
        return self


def constant_model(value: str, column: str) -> PipelineModel:
    """Return a model that always predicts the SQL literal `value`, as a fallback for insufficient training data."""
    return PipelineModel(
        [SQLTransformer(statement=f"select *, {value} as {column} from __THIS__")]
    )
