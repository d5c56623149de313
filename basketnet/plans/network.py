"""The whole item-network analysis for many runs in one plan.

baskets -> item frequencies -> one-to-one rules -> node ids -> directed edges
-> nodes -> undirected graph -> communities -> modularity -> summary.

Item frequencies are stored, as the rules, the dictionary and the nodes all read
them; the baskets should be a stored table too.  The rules are checkpointed once
(they are small: at most (mean basket size / min_support)^2 per run) because the graph steps
read them several times and community detection iterates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketnet.operators.baskets import item_frequencies
from basketnet.operators.communities import detect_communities, modularity
from basketnet.operators.graph import (
    attach_communities,
    network_dictionary,
    network_edges,
    network_nodes,
    network_summary,
    undirected_edges,
)
from basketnet.operators.rules import pair_rules
from basketnet.session import checkpoint_dir
from basketnet.storage import stored


@dataclass
class ItemNetwork:
    """The tables of one analysis; every table carries the run keys ``by``."""

    by: list[str]
    baskets: DataFrame
    freqs: DataFrame
    rules: DataFrame
    dictionary: DataFrame
    edges: DataFrame
    nodes: DataFrame
    undirected: DataFrame
    _membership: DataFrame | None = None
    _modularity: DataFrame | None = None

    @property
    def membership(self) -> DataFrame:
        """(run keys, id, community_id, community), computed on first use."""
        if self._membership is None:
            self._membership = detect_communities(self.undirected, self.by).checkpoint()
        return self._membership

    @property
    def modularity(self) -> DataFrame:
        if self._modularity is None:
            self._modularity = modularity(self.undirected, self.membership, self.by)
        return self._modularity

    def nodes_with_communities(self) -> DataFrame:
        return attach_communities(self.nodes, self.membership.select(*self.by, "id", "community"), self.by)

    def summary(self) -> DataFrame:
        runs = self.freqs.select(*self.by).distinct()
        return network_summary(
            runs, self.rules, self.nodes, self.undirected, self.membership, self.modularity, self.by
        )


def item_network(
    baskets: DataFrame,
    by: Sequence[str] = (),
    min_support: float = 0.005,
    min_confidence: float = 0.2,
    min_lift: float = 1.0,
    support_basis: str = "pair",
) -> ItemNetwork:
    """Build the network tables of every run in ``baskets``."""
    by = list(by)
    checkpoint_dir(baskets.sparkSession)
    freqs = stored(item_frequencies(baskets, by))
    rules = pair_rules(baskets, by, min_support, min_confidence, min_lift, support_basis, freqs).checkpoint()
    dictionary = stored(
        network_dictionary(freqs, rules, min_support, by, include_endpoints=(support_basis == "antecedent"))
    )
    edges = network_edges(rules, dictionary, by)
    nodes = network_nodes(rules, dictionary, freqs, by)
    und = undirected_edges(edges, by)
    return ItemNetwork(by, baskets, freqs, rules, dictionary, edges, nodes, und)
