"""Models and jobs: staging, the zone dimension, facts, marts, reports and pipelines."""
