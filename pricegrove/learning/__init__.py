"""Distributed training and tuning of tree ensembles, using partial aggregates that Spark shuffles and reduces."""
