"""End-to-end batch jobs built from sources and operators."""
