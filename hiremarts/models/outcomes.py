"""Application outcome probabilities for each step, modelled as an absorbing Markov chain per tenant."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts.eligibility import known_applications
from hiremarts.sources import SourceLike, open_source


def step_outcome_probabilities(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the probabilities of eventually joining, being rejected or withdrawing, per tenant and step.

    Cycles are supported. Transitions are weighted by distinct application count, so an application that repeats one
    counts once. Spark aggregates the history to a few dozen transitions per tenant, and only those reach the solver.
    """
    tables = open_source(spark, source)
    absorbing_steps = list(tables.codes.final_steps)
    transition_counts = (
        tables["application_state_history"]
        .filter(
            (F.col("from_step") != F.col("to_step"))
            & ~F.col("from_step").isin(absorbing_steps)
        )
        .select("app_id", "from_step", "to_step")
        .distinct()
        .join(known_applications(tables), "app_id")
        .groupBy("tenant", "from_step", "to_step")
        .count()
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_absorption_probabilities(transitions: pa.Table) -> pa.Table:
        from_steps = transitions["from_step"].to_numpy()
        to_steps = transitions["to_step"].to_numpy()
        steps = np.unique(np.concatenate([from_steps, to_steps, absorbing_steps]))
        transition_matrix = np.zeros((len(steps), len(steps)))
        transition_matrix[
            steps.searchsorted(from_steps), steps.searchsorted(to_steps)
        ] = transitions["count"].to_numpy()
        has_outgoing = transition_matrix.any(axis=1)
        transition_matrix[has_outgoing] /= transition_matrix[has_outgoing].sum(
            axis=1, keepdims=True
        )

        is_absorbing = steps[:, None] == absorbing_steps
        reachable = is_absorbing.copy()
        while (
            newly_reachable := (transition_matrix @ reachable > 0) & ~reachable
        ).any():
            reachable |= newly_reachable
        # Steps with no path to an absorbing step would make the system singular, and their probabilities are 0 anyway.
        transition_matrix[~reachable.any(axis=1)] = 0
        probabilities = np.where(
            reachable,
            np.linalg.solve(np.eye(len(steps)) - transition_matrix, is_absorbing).clip(
                0, 1
            ),
            0,
        )[has_outgoing]
        columns = [
            pa.repeat(transitions["tenant"][0], len(probabilities)),
            steps[has_outgoing],
            *probabilities.T,
        ]
        return pa.table(
            columns, ["tenant", "step_id", "p_joined", "p_rejected", "p_withdrawn"]
        )

    schema = "tenant string, step_id bigint, p_joined double, p_rejected double, p_withdrawn double"
    return transition_counts.groupBy("tenant").applyInArrow(
        solve_absorption_probabilities, schema
    )
