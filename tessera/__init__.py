"""tessera: Spark-native batch and streaming analytics for two workloads.

* Term relevance over a labelled document collection: how strongly each term
  relates to each category, measured by the Jaccard index of their document
  sets, read from whitespace-separated text files.
* Vessel traffic over a log of AIS position reports: cleaning, traffic volume,
  most tracked vessels, co-observed speeds, navigation accuracy, status mix,
  trajectories, encounters and streaming variants.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
