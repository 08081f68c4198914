"""Results map jobs: rollups of the published documents, layers, frames and pick lists."""
