"""Adapters that load feature vectors into NumPy. Encoded flights are converted without building Spark ML vectors."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, unwrap_udt


class Entries(NamedTuple):
    """Vectors in sparse coordinate (COO) format: row, slot and value, in row order. Omitted values are 0."""

    row_count: int
    vector_size: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of_matrix(
        cls, vector_size: int, slots: np.ndarray, values: np.ndarray
    ) -> "Entries":
        row_indices = np.repeat(np.arange(len(values)), values.shape[1])
        return cls(
            len(values),
            vector_size,
            row_indices,
            np.broadcast_to(slots, values.shape).ravel(),
            values.ravel(),
        )


class VectorSource(Protocol):
    def columns(self) -> list[Column | str]:
        """Return the input columns to select."""

    def entries(self, batch: pa.RecordBatch) -> Entries:
        """Convert a non-empty record batch of those columns to vector entries."""


@dataclass(frozen=True)
class VectorColumn:
    """Vector source for a column of dense or sparse Spark ML vectors."""

    name: str

    def columns(self) -> list[Column | str]:
        vector = unwrap_udt(self.name)
        size = coalesce(vector["size"], F.size(vector["values"]))
        # Dense vectors have null indices, and a long run of null lists is very slow to write to Arrow.
        indices = coalesce(vector["indices"], array().cast("array<int>"))
        return [
            size.alias("size"),
            indices.alias("indices"),
            vector["values"].alias("values"),
        ]

    def entries(self, batch: pa.RecordBatch) -> Entries:
        lengths = pc.list_value_length(batch["values"]).to_numpy()
        values = batch["values"].flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), lengths)
        slots = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
        is_sparse = pc.list_value_length(batch["indices"]).to_numpy() > 0
        slots[is_sparse[row_indices]] = batch["indices"].flatten().to_numpy()
        return Entries(len(batch), batch["size"][0].as_py(), row_indices, slots, values)


@dataclass(frozen=True)
class ChosenSlots:
    """Vector source for selected slots of encoded rows.

    `categories` maps each one-hot slot to (position in `category_slots`, active value, inactive value).
    """

    slots: tuple[int, ...]
    categories: dict[int, tuple[int, float, float]]

    def columns(self) -> list[Column | str]:
        return ["scaled_values", "category_slots"]

    def entries(self, batch: pa.RecordBatch) -> Entries:
        scaled_values, active_slots = (
            _to_matrix(batch[name]) for name in self.columns()
        )
        values = np.empty((len(self.slots), len(batch)))
        for slot_values, slot in zip(values, self.slots):
            if slot in self.categories:
                position, active_value, inactive_value = self.categories[slot]
                slot_values[:] = np.where(
                    active_slots[:, position] == slot, active_value, inactive_value
                )
            else:
                slot_values[:] = scaled_values[:, slot]
        return Entries.of_matrix(len(self.slots), np.arange(len(self.slots)), values.T)


@dataclass(frozen=True)
class WholeVectors:
    """Vector source for encoded rows: the numeric slots in `numbers`, followed by all one-hot slots.

    A one-hot slot holds its entry in `set_values` when active, and 0 otherwise.
    """

    numbers: list[int]
    set_values: np.ndarray

    def columns(self) -> list[Column | str]:
        return ["scaled_values", "category_slots"]

    def entries(self, batch: pa.RecordBatch) -> Entries:
        scaled_values, active_slots = (
            _to_matrix(batch[name]) for name in self.columns()
        )
        n_numeric = len(self.numbers)
        ohe_indices = active_slots - scaled_values.shape[1]
        slots = np.hstack(
            [
                np.broadcast_to(np.arange(n_numeric), (len(batch), n_numeric)),
                n_numeric + ohe_indices,
            ]
        )
        values = np.hstack(
            [scaled_values[:, self.numbers], self.set_values[ohe_indices]]
        )
        return Entries.of_matrix(n_numeric + len(self.set_values), slots, values)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )
