"""The five workloads (buildings, reviews, tracks, products, cinema) as DataFrame
plans, their report jobs, and cross-source audits."""
