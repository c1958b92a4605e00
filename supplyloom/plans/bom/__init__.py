"""Bill of materials (BOM) jobs."""
