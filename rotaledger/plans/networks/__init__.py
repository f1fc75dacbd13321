"""Graph analysis of members linked by transfers, matching attributes and shared groups."""

from rotaledger.plans.networks.clusters import (
    duplicate_member_clusters,
    transfer_network_clusters,
)
from rotaledger.plans.networks.contagion import arrears_contagion_score

__all__ = [
    "arrears_contagion_score",
    "duplicate_member_clusters",
    "transfer_network_clusters",
]
