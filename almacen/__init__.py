"""almacen: retail store analytics on Spark DataFrames.

Loads and validates the store tables (products, sales, customers, categories,
road network), builds its sales reports and exploratory statistics, scores
prices with a rule-based formula, and offers fuzzy text matching, vector
search and road routing as distributed Spark jobs.
"""
