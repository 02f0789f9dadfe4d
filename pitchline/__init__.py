"""pitchline: a Spark-native warehouse for football league feeds.

Landed API documents (teams, standings, scorers) flow through bronze extraction, silver
cleaning and gold dimensions and facts, then into KPI views, week-by-week trend tables,
data-quality reports and k-means performance segmentation.  Every step is a DataFrame
function; ``pitchline.plans`` composes them into jobs and ``pitchline.streaming`` runs
them incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
