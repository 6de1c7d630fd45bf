"""The batch jobs, composed from sources, site rules and operators."""
