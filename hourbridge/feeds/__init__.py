"""Parse landed XML pages into typed, validated records."""
