"""League warehouse jobs: bronze extractors, silver cleaners, gold dimensions and facts,
KPI views, week-by-week trends, data-quality reports and performance segmentation."""
