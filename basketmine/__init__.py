"""basketmine: market-basket analysis on Spark DataFrames.

Baskets come from basket text or point-of-sale tables; the miner measures item and
itemset support, finds frequent itemsets level by level, derives association rules
with any number of items on either side and writes the miner's text reports.
"""
