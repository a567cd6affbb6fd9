"""Presidential vote transfers from the first round to the run-off, estimated by least squares over sections.

Each task computes partial Gram matrices for its sections, Spark sums them, and each year's normal equations
are solved from the sums. Matrix size depends on the number of ballot choices, not the number of sections.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, collect_list, expr, lit, struct

from tallyhouse.config import FIRST_ROUND, ROUNDS, RUN_OFF
from tallyhouse.functions.columns import is_in_codes, sum_columns
from tallyhouse.functions.lists import make_struct
from tallyhouse.functions.votes import is_presidential
from tallyhouse.keys import SECTION_KEY, period_area_key

_PRODUCTS_SCHEMA = "ano int, from_round int, from_number int, to_round int, to_number int, product double"
_MODEL_SCHEMA = (
    "ano int, to_number int, from_number int, sections bigint, coefficient double"
)
# Sentinel round and ballot number with one vote per section. Its Gram matrix diagonal entry is the section count.
_COUNT_SENTINEL = 0


def fit_runoff_transfer_model(section_votes: DataFrame) -> DataFrame:
    """For each year, regress each run-off choice's section votes on the votes for the first-round choices.

    Only sections with votes in both rounds are included. The fit has no intercept and no constraints,
    so poorly determined coefficients can fall outside [0, 1].
    """
    section_vectors = (
        section_votes.where(is_presidential() & is_in_codes("turno", ROUNDS))
        .groupBy(*period_area_key(SECTION_KEY), "nr_votavel")
        .agg(expr("double(coalesce(sum(qt_votos), 0)) AS votes"))
        .repartition("ano", *SECTION_KEY)
        .groupBy("ano", *SECTION_KEY)
        .agg(collect_list(struct("turno", "nr_votavel", "votes")).alias("ballot"))
        .where("array_min(ballot.turno) < array_max(ballot.turno)")
    )
    sentinel_entry = make_struct(
        turno=lit(_COUNT_SENTINEL), nr_votavel=lit(_COUNT_SENTINEL), votes=lit(1.0)
    )
    products = (
        section_vectors.select(
            "ano", array_append("ballot", sentinel_entry).alias("ballot")
        )
        .mapInArrow(_compute_gram_matrices, _PRODUCTS_SCHEMA)
        .groupBy("ano", "from_round", "from_number", "to_round", "to_number")
        .agg(*sum_columns(["product"]))
    )
    return products.groupBy("ano").applyInPandas(_solve_least_squares, _MODEL_SCHEMA)


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of section votes for each batch and year, indexed by round and ballot number."""
    for batch in batches:
        for year in pc.unique(batch["ano"]):
            section_vectors = batch["ballot"].filter(pc.equal(batch["ano"], year))
            rounds, ballot_numbers, votes = (
                field.to_numpy() for field in section_vectors.flatten().flatten()
            )
            choices, column_indices = np.unique(
                np.column_stack([rounds, ballot_numbers]), axis=0, return_inverse=True
            )
            vote_matrix = np.zeros((len(section_vectors), len(choices)))
            vote_matrix[
                pc.list_parent_indices(section_vectors).to_numpy(),
                column_indices.ravel(),
            ] = votes

            gram = vote_matrix.T @ vote_matrix
            from_indices, to_indices = np.indices(gram.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "ano": pa.repeat(year, gram.size),
                    "from_round": choices[from_indices, 0],
                    "from_number": choices[from_indices, 1],
                    "to_round": choices[to_indices, 0],
                    "to_number": choices[to_indices, 1],
                    "product": gram.ravel(),
                }
            )


def _solve_least_squares(products: pd.DataFrame) -> pd.DataFrame:
    full_gram = products.pivot(
        index=["from_round", "from_number"],
        columns=["to_round", "to_number"],
        values="product",
    )
    num_sections = int(
        full_gram.loc[
            (_COUNT_SENTINEL, _COUNT_SENTINEL), (_COUNT_SENTINEL, _COUNT_SENTINEL)
        ]
    )
    first_round = full_gram.loc[FIRST_ROUND].fillna(0.0)
    gram = first_round[FIRST_ROUND][first_round.index].to_numpy()
    moments = first_round[RUN_OFF]
    # Scale the features so that rounding error from major candidates does not dominate minor candidates.
    scale = np.sqrt(np.maximum(np.diag(gram), 1.0))[:, None]
    coefficients = (
        np.linalg.lstsq(
            gram / scale / scale.T, moments.to_numpy() / scale, rcond=1e-13
        )[0]
        / scale
    )
    model = pd.DataFrame(coefficients, moments.index, moments.columns).melt(
        value_name="coefficient", ignore_index=False
    )
    return model.reset_index().assign(
        ano=products["ano"].iloc[0], sections=num_sections
    )
