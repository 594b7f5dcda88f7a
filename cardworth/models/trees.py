"""Forests and boosted trees, stored as a table of nodes."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from cardworth.models.spec import FeatureSpec
from cardworth.runtime import arrow_schema
from cardworth.schema import TABLE_SCHEMAS
from cardworth.sources.model_tables import (
    get_current_version,
    load_model_table,
    new_version,
    save_model_table,
)
from cardworth.tasks import apply_model, to_matrix

LEAF = -1


class Nodes(NamedTuple):
    """Unordered node arrays of a tree. A row goes ``left`` if its feature at index ``slot`` is at most ``threshold``."""

    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


@dataclass(frozen=True)
class Tree:
    """Node arrays in breadth-first order, with each right child directly after its left sibling.

    A leaf is its own left child and has an infinite threshold, so traversal can be vectorised across rows.
    """

    number: int
    weight: float
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, tree_no: int, weight: float, nodes: Nodes, root: int = 0) -> Self:
        """Build a tree from the nodes reachable from ``root``."""
        levels = [np.array([root])]
        while len(split_nodes := levels[-1][nodes.left[levels[-1]] != LEAF]):
            levels.append(
                np.column_stack(
                    [nodes.left[split_nodes], nodes.right[split_nodes]]
                ).ravel()
            )
        bfs_order = np.concatenate(levels)
        is_split = nodes.left[bfs_order] != LEAF
        return cls(
            tree_no,
            weight,
            slot=np.where(is_split, nodes.slot[bfs_order], 0).astype(np.intp),
            threshold=np.where(is_split, nodes.threshold[bfs_order], np.inf),
            left=np.where(
                is_split, 2 * is_split.cumsum() - 1, np.arange(len(bfs_order))
            ),
            value=np.where(is_split, 0.0, nodes.value[bfs_order]),
            cover=nodes.cover[bfs_order],
            depth=np.repeat(np.arange(len(levels)), [len(level) for level in levels]),
        )

    @classmethod
    def constant(cls, tree_no: int, value: float, cover: int) -> Self:
        """Build a single-leaf tree that always predicts ``value``."""
        return cls.of(
            tree_no, 1.0, Nodes(*map(np.atleast_1d, (0, 0.0, LEAF, LEAF, value, cover)))
        )

    @classmethod
    def from_rows(cls, rows: Mapping[str, np.ndarray]) -> Self:
        """Build a tree from its ``tree_nodes`` columns, sorted by ``node_no``, plus a ``slot`` feature index column."""
        left, right = (
            np.where(
                rows[child_col] == LEAF,
                LEAF,
                np.searchsorted(rows["node_no"], rows[child_col]),
            )
            for child_col in ("left_no", "right_no")
        )
        nodes = Nodes(
            rows["slot"],
            rows["threshold"],
            left,
            right,
            rows["leaf_value"],
            rows["cover"],
        )
        return cls.of(int(rows["tree_no"][0]), float(rows["tree_weight"][0]), nodes)

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.left != np.arange(len(self.left))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf value multiplied by the tree weight."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        node = np.zeros(len(features), np.intp)
        for _ in range(self.depth[-1]):
            node = self.left[node] + (
                flat_features[row_offsets + self.slot[node]] > self.threshold[node]
            )
        return self.weight * self.value[node]


@dataclass(frozen=True)
class TreeEnsemble:
    """Predicts log price as the sum of weighted leaf values. ``trees`` is empty if the training set was empty."""

    name: str
    spec: FeatureSpec
    trees: tuple[Tree, ...]

    @classmethod
    def load_all(
        cls, spark: SparkSession, folder: str
    ) -> tuple[dict[str, Self], FeatureSpec]:
        """Load all ensembles in a model folder, keyed by name, and their shared feature spec."""
        folder = get_current_version(spark, folder).folder
        spec = FeatureSpec.load(spark, folder)
        nodes = (
            load_model_table(spark, folder, "tree_nodes").sort_by("node_no").to_pandas()
        )
        nodes["slot"] = nodes["feature"].map(
            {name: slot for slot, name in enumerate(spec.names)}
        )
        if (nodes["slot"].isna() & (nodes["left_no"] != LEAF)).any():
            raise ValueError(
                f"The trees in {folder} split on a feature that is not in its feature_specs."
            )
        columns = {name: nodes[name].to_numpy() for name in nodes}
        trees_by_model: dict[str, list[Tree]] = {}
        for (name, _), row_indices in sorted(
            nodes.groupby(["model", "tree_no"]).indices.items()
        ):
            trees_by_model.setdefault(name, []).append(
                Tree.from_rows(
                    {key: column[row_indices] for key, column in columns.items()}
                )
            )
        return {
            name: cls(name, spec, tuple(trees))
            for name, trees in trees_by_model.items()
        }, spec

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str | None = None) -> Self:
        """Load an ensemble by name. ``name`` may be omitted if the folder contains at most one."""
        ensembles, spec = cls.load_all(spark, folder)
        if name is None and len(ensembles) <= 1:
            return next(iter(ensembles.values()), cls("", spec, ()))
        if name not in ensembles:
            raise LookupError(
                f"{folder} holds the ensembles {sorted(ensembles)}, not {name!r}."
            )
        return ensembles[name]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``tree_nodes`` and ``feature_specs`` tables, replacing any existing model."""
        schema = arrow_schema(TABLE_SCHEMAS["tree_nodes"])
        batches = [pa.record_batch(self._columns(tree), schema) for tree in self.trees]
        with new_version(spark, folder, "trees") as version:
            save_model_table(
                spark, version, "tree_nodes", pa.Table.from_batches(batches, schema)
            )
            self.spec.save(spark, version)

    def _columns(self, tree: Tree) -> dict[str, np.ndarray]:
        num_nodes = len(tree.left)
        is_split = tree.is_split
        return {
            "model": np.full(num_nodes, self.name, object),
            "tree_no": np.full(num_nodes, tree.number),
            "node_no": np.arange(num_nodes),
            "feature": np.where(
                is_split, np.array(self.spec.names, object)[tree.slot], ""
            ),
            "threshold": np.where(is_split, tree.threshold, 0.0),
            "left_no": np.where(is_split, tree.left, LEAF),
            "right_no": np.where(is_split, tree.left + 1, LEAF),
            "leaf_value": tree.value,
            "cover": tree.cover,
            "tree_weight": np.full(num_nodes, tree.weight),
        }

    def predict(self, vectors: pa.Array) -> np.ndarray:
        """Predict log prices for a batch of feature vectors."""
        features = to_matrix(vectors)
        return sum(tree.predict(features) for tree in self.trees)

    def prediction(self) -> Column:
        """Return the predicted log price column for encoded cards, or null if the ensemble has no trees."""
        if not self.trees:
            return lit(None).cast("double")
        return apply_model(self, TreeEnsemble.predict, "double", self.spec.vector())
