"""Read the corpus tables from a directory and train classifiers on their labels.

- `documents`: `doc_id` and `text`
- `labels`, for a subset of documents: `doc_id`, and `quality` and `toxic` as 0 or 1
- `pages`: `page_id`, `url` and `html`
- `conversations`: `conv_id`, `turn`, `role` and `text`

Extra columns are allowed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylens.llm.quality_classifier import QualityClassifier
from assaylens.llm.toxicity import ToxicityClassifier
from assaylens.llm.training import in_fold

# Maps each label column to (held-out fold, number of folds).
_HOLDOUT_SPLITS = {"quality": (0, 5), "toxic": (2, 4)}
# Minimum score for a document to be classified as high quality or toxic.
SCORE_THRESHOLD = 0.3


def held_out(label_col: str) -> Column:
    """Return a boolean column that flags documents in the held-out fold for `label_col`."""
    return in_fold("doc_id", *_HOLDOUT_SPLITS[label_col])


@dataclass(frozen=True)
class Corpus:
    """The tables in `folder`, each a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def _training_labels(self, label_col: str) -> DataFrame:
        labels_df = self.read("labels").filter(~held_out(label_col))
        return labels_df.select("doc_id", col(label_col).alias("label"))

    def quality_classifier(self) -> QualityClassifier:
        """Fit a classifier on the training split of the quality labels."""
        return QualityClassifier.fit(
            self.read("documents"), self._training_labels("quality")
        )

    def toxicity_classifier(self) -> ToxicityClassifier:
        """Fit a classifier on the training split of the toxicity labels."""
        return ToxicityClassifier.fit(
            self.read("documents"), self._training_labels("toxic")
        )
