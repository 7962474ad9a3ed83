"""Mirror table jobs: change previews, tombstones and recovery."""
