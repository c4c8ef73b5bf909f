"""Propensity ranking on Spark.

Builds the customer table from its source tables, profiles it, prepares model
features, trains and compares classifiers, ranks customers by their chance of
responding and answers campaign questions (whom to call on a budget, how many
calls reach a target share of responders).  Everything is expressed as Spark
DataFrame plans so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
