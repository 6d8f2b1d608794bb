"""Declarative configuration for inputs, joins, cleaning rules, models and schedules."""

from tripflow.plans.feed import Feed
from tripflow.plans.formula import Formula
from tripflow.plans.period import Period
from tripflow.plans.ranges import Range
from tripflow.plans.recipe import Recipe

__all__ = ["Feed", "Formula", "Period", "Range", "Recipe"]
