"""Connected collaboration networks of credited people.

People are linked through the episodes they share, as a bipartite graph of
(person, episode) credits, so an episode with many writers costs one edge per
writer rather than one per pair.  Labels start as each person's own id and
repeatedly take the smallest label reachable through an episode (two hops per
round); a pointer-jumping step (a label adopts its own label's label) shortens
long chains.  Each round's labels are checkpointed to cut the lineage, and the loop
ends when a round changes nothing, at which point every person carries the
smallest person id of its component.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.stats import join_on_group
from episodic.session import checkpoint_root

log = logging.getLogger(__name__)


def _hop(credits: DataFrame, labels: DataFrame) -> DataFrame:
    """Each person takes the smallest label among people sharing an episode with it."""
    per_episode = join_on_group(credits, labels, ["person_id"]).groupBy("episode_id").agg(F.min("label").alias("ep_label"))
    reached = credits.join(per_episode, "episode_id").groupBy("person_id").agg(F.min("ep_label").alias("cand"))
    return labels.join(reached, "person_id", "left").select(
        "person_id", F.least("label", F.coalesce("cand", "label")).alias("label"))


def _jump(labels: DataFrame) -> DataFrame:
    """Each person adopts the label of its label, when smaller."""
    target = labels.select(F.col("person_id").alias("_t"), F.col("label").alias("_tl"))
    return (labels.join(target, labels["label"] == target["_t"], "left")
            .select("person_id", F.least("label", F.coalesce("_tl", "label")).alias("label")))


def collaboration_components(directors: DataFrame, writers: DataFrame) -> DataFrame:
    """One row per credited person: person_id, component_id (smallest member id), component_size."""
    checkpoint_root(directors.sparkSession)
    credits = (directors.select("episode_id", "person_id").unionByName(writers.select("episode_id", "person_id"))
               .where(F.col("person_id") != "").distinct()).checkpoint(eager=True)
    labels = credits.select("person_id").distinct().withColumn("label", F.col("person_id")).checkpoint(eager=True)
    for round_no in count(1):
        spread = _hop(credits, _hop(credits, labels))
        jumped = _jump(spread).checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "person_id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        log.info("components round %d: %s", round_no, "changed" if changed else "stable")
        if not changed:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
            return join_on_group(labels, sizes, ["label"]).select(
                "person_id", F.col("label").alias("component_id"), "component_size")
