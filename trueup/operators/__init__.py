"""Relational building blocks the jobs are made of."""

from trueup.operators.reconcile import reconcile
from trueup.operators.joins import (sized_broadcast, point_in_time_join, semi_join_on,
                                   skew_split_join)

__all__ = ["reconcile", "sized_broadcast", "point_in_time_join", "semi_join_on",
           "skew_split_join"]
