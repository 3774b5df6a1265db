"""Graph analysis of links between applications and between openings."""

from hiremarts.network.shared_applicants import (
    competing_opening_groups,
    similar_openings,
)
from hiremarts.network.transfers import transfer_chain_origins

__all__ = ["competing_opening_groups", "similar_openings", "transfer_chain_origins"]
