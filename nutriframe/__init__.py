"""Nutrition analytics on Spark.

Turns a branded-food release (products, descriptions, nutrient measurements
and small dictionaries) into one validated row per product, profiles that
table, cross-validates calorie-class and food-group classifiers, and
clusters products in nutrient space.  Every step is a DataFrame plan or a
Spark ML fit; only scalars, model parameters and metric tables reach the
Spark driver.
"""

__version__ = "0.1.0"
