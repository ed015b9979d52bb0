"""Preprocessing written by the user, fitted on one split and applied to others.

A preprocessing function takes a table and a :class:`Learned` store and returns
the transformed table.  Row-wise steps are ordinary DataFrame code.  Whatever has
to be learned from all rows goes through the store::

    def preprocess(df, learned):
        low, high = learned.rows("range", df.agg(F.min("age"), F.max("age")))[0]
        words = learned.vocabulary("words", df, ["title"], VocabularyParams(top_k=1000))
        return words.transform(df).withColumn("age", (F.col("age") - low) / (high - low))

While fitting, the store computes each of these from the training rows and saves
it.  Afterwards the same function runs on any other table, and the store answers
from what was saved: the given DataFrame is not evaluated, so other rows cannot
change what was learned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from featureprep.operators.vocabulary import VocabularyEncoder, VocabularyModel, VocabularyParams
from featureprep.sources import files

# Names the current version below the folder of a saved preprocessing.
CURRENT = "PREPROCESSING"


class Learned:
    """Named values learned from a training split, kept below one folder."""

    def __init__(self, spark: SparkSession, path: str, fitting: bool):
        self._spark, self._path, self._fitting = spark, path, fitting
        self._names: set[str] = set()

    def _place(self, name: str) -> str:
        if not name.replace("_", "").replace("-", "").isalnum():
            raise ValueError(f"{name!r} should consist of letters, digits, - and _")
        if self._fitting and name in self._names:
            raise ValueError(f"two learned values are called {name!r}")
        self._names.add(name)
        place = files.join(self._path, "learned", name)
        if not self._fitting and not files.exists(place):
            raise KeyError(f"nothing called {name!r} was learned from the training rows")
        return place

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """A table of any size, such as statistics per user."""
        place = self._place(name)
        if self._fitting:
            df.write.parquet(place)
        return self._spark.read.parquet(place)

    def rows(self, name: str, df: DataFrame) -> list[Row]:
        """The rows of a small table, such as one row of totals."""
        return self.table(name, df).collect()

    def vocabulary(self, name: str, df: DataFrame, features: Sequence[str],
                   params: VocabularyParams) -> VocabularyModel:
        """Frequency-ranked vocabularies of token features."""
        place = self._place(name)
        if self._fitting:
            model = VocabularyEncoder(features, params).fit(df)
            model.save(place)
            return model
        return VocabularyModel.load(self._spark, place)


PreprocessingFunction = Callable[[DataFrame, Learned], DataFrame]


@dataclass
class Preprocessing:
    """A preprocessing function with all it has learned."""

    function: PreprocessingFunction
    path: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the function without learning anything."""
        return self.function(df, Learned(df.sparkSession, self.path, fitting=False))

    @classmethod
    def load(cls, path: str, function: PreprocessingFunction | None = None) -> "Preprocessing":
        """The preprocessing last saved in ``path``.

        The function is stored as Python code that runs when it is loaded, so load
        only folders you trust.  Pass ``function`` to use the code you have instead.
        """
        version = files.join(path, files.read_bytes(files.join(path, CURRENT)).decode())
        if function is None:
            function = cloudpickle.loads(files.read_bytes(files.join(version, "function.pkl")))
        return cls(function, version)


def fit_preprocessing(function: PreprocessingFunction, train: DataFrame,
                      path: str) -> tuple[Preprocessing, DataFrame]:
    """Fit ``function`` on the training rows and save it as a new version in ``path``.

    Returns the fitted preprocessing and the transformed training rows.  An
    earlier version stays current until everything is saved.
    """
    version = f"preprocessing-{uuid.uuid4().hex[:12]}"
    fitted = Preprocessing(function, files.join(path, version))
    done = function(train, Learned(train.sparkSession, fitted.path, fitting=True))
    files.write_bytes(files.join(fitted.path, "function.pkl"), cloudpickle.dumps(function))
    files.write_text_atomic(files.join(path, CURRENT), version)
    return fitted, done
