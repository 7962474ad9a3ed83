"""Work order jobs: planned hours, progress logs and plan-versus-actual tracking."""
