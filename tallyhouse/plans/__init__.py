"""End-to-end pipelines: multiple stages behind one entry point, safe to rerun after a failure."""
