"""Load models by address and hot-swap the model used by running scorers.

A model's address is one of:

* the folder of a saved Spark ML pipeline or a standalone Spark ML random forest;
* ``<folder>#<name>`` for a forest in a folder of forest tables;
* the folder of a registry, which resolves to the currently deployed model.
"""

import posixpath
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

from staywatch.models.base import Model
from staywatch.models.classifiers import StandaloneForest, TrainedModel
from staywatch.models.forest import Forest
from staywatch.sources import files


class ModelRegistry:
    """A folder with one small file per deployment. The latest file contains the deployed model's address."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def deployed(self) -> str | None:
        """Return the address of the deployed model, or None if nothing is deployed."""
        entries = self._entries()
        return (
            files.read_text(self.spark, posixpath.join(self.folder, entries[-1]))
            if entries
            else None
        )

    def deploy(self, address: str) -> None:
        """Deploy a model. It is loaded first as validation, so a broken model never reaches a scorer."""
        folder, separator, name = _resolve_address(self.spark, address).partition("#")
        address = files.qualify_path(self.spark, folder) + separator + name
        if address == self.deployed():
            return
        load_model(self.spark, address)
        entry_path = posixpath.join(
            self.folder, f"deployment-{len(self._entries()):08d}"
        )
        with files.staged(self.spark, entry_path) as staging_path:
            files.write_text(self.spark, staging_path, address)

    def _entries(self) -> list[str]:
        return files.list_matching(self.spark, self.folder, "deployment-*")


def _resolve_address(spark: SparkSession, address: str) -> str:
    return (
        address
        if "#" in address
        else ModelRegistry(spark, address).deployed() or address
    )


def load_model(spark: SparkSession, address: str) -> Model:
    """Load the model at ``address`` for scoring, without any fitting."""
    folder, _, name = _resolve_address(spark, address).partition("#")
    if name:
        return Forest(spark, folder, name)
    if files.exists(spark, posixpath.join(folder, "stages")):
        return TrainedModel.load(folder)
    if files.exists(spark, posixpath.join(folder, "metadata")):
        return StandaloneForest(folder)
    raise LookupError(f"no model is saved or deployed at {address}")


def make_model_loader(spark: SparkSession, address: str) -> Callable[[], Model]:
    """Create a function that returns the current model at ``address``, reloading only after a new deployment."""
    cached_load = lru_cache(maxsize=1)(
        lambda resolved_address: load_model(spark, resolved_address)
    )
    return lambda: cached_load(_resolve_address(spark, address))
