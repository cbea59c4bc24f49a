"""cinelake: a Spark-native warehouse for film, streaming-catalog, theatre and trending-video data.

Raw CSV-style feeds are landed in bronze, cleaned into silver, modelled as a
star schema in gold, loaded into catalog tables and served as dashboard KPIs
and charts. Every step is a DataFrame transformation that runs on a cluster.
"""

__version__ = "0.2.0"
