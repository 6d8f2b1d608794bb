"""Example analyses to use as templates; see `tripflow.jobs.analysis`."""
