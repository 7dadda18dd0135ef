"""End-to-end pipelines that run the jobs of all layers in dependency order."""
