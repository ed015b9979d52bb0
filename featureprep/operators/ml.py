"""``pyspark.ml`` stages for the vocabulary transform.

``TokenVocabulary`` is an Estimator and ``TokenVocabularyModel`` its Model, so
the fitted vocabularies can sit in a ``Pipeline`` next to other stages, be
fitted on a training split and applied unchanged to any other split, and be
saved and loaded with the usual ML persistence (``model.write().save(path)``,
``TokenVocabularyModel.load(path)``, or as part of a ``PipelineModel``).
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from featureprep.operators.vocabulary import VocabularyEncoder, VocabularyModel, VocabularyParams


class _VocabularyParams(Params):
    features = Param(Params._dummy(), "features", "list features to encode in place",
                     typeConverter=TypeConverters.toListString)
    topK = Param(Params._dummy(), "topK", "keep this many tokens per feature; -1 keeps all",
                 typeConverter=TypeConverters.toInt)
    frequencyThreshold = Param(Params._dummy(), "frequencyThreshold",
                               "least count of a kept token; -1 keeps all",
                               typeConverter=TypeConverters.toInt)
    numOovBuckets = Param(Params._dummy(), "numOovBuckets",
                          "ids for unknown tokens (0 gives -1)", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(features=[], topK=-1, frequencyThreshold=-1, numOovBuckets=0)

    def vocabulary_params(self) -> VocabularyParams:
        top_k = self.getOrDefault(self.topK)
        threshold = self.getOrDefault(self.frequencyThreshold)
        return VocabularyParams(top_k=None if top_k < 0 else top_k,
                                frequency_threshold=None if threshold < 0 else threshold,
                                num_oov_buckets=self.getOrDefault(self.numOovBuckets))


class TokenVocabulary(Estimator, _VocabularyParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns one frequency-ranked vocabulary per listed feature."""

    def __init__(self, features=None, topK=-1, frequencyThreshold=-1, numOovBuckets=0):
        super().__init__()
        self._set(features=list(features or []), topK=topK,
                  frequencyThreshold=frequencyThreshold, numOovBuckets=numOovBuckets)

    def _fit(self, dataset: DataFrame) -> "TokenVocabularyModel":
        fitted = VocabularyEncoder(self.getOrDefault(self.features),
                                   self.vocabulary_params()).fit(dataset)
        model = TokenVocabularyModel(fitted)
        return self._copyValues(model)


class TokenVocabularyModel(Model, _VocabularyParams, MLWritable, MLReadable):
    """Replaces every listed feature's tokens by their ids."""

    def __init__(self, fitted: VocabularyModel | None = None):
        super().__init__()
        self.fitted = fitted
        if fitted is not None:
            p = fitted.params
            self._set(features=list(fitted.features),
                      topK=-1 if p.top_k is None else p.top_k,
                      frequencyThreshold=-1 if p.frequency_threshold is None
                      else p.frequency_threshold,
                      numOovBuckets=p.num_oov_buckets)

    @property
    def vocabulary(self) -> DataFrame:
        """``(feature, token, frequency, id)`` of every fitted vocabulary."""
        return self.fitted.vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: TokenVocabularyModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)
        self.instance.fitted.save(path.rstrip("/") + "/vocabulary")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> TokenVocabularyModel:
        spark = SparkSession.getActiveSession()
        return self.cls(VocabularyModel.load(spark, path.rstrip("/") + "/vocabulary"))
