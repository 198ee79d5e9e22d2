"""tiffin: batch and streaming analytics for a diet-meal subscription service on Spark.

Every job is a function from DataFrames to DataFrames over whole tables: nutrition
targets, allergen screening, order admission against calorie, stock and courier limits,
stock bookkeeping, delivery confirmation, integrity checks and reports.
"""

__version__ = "0.1.0"
