"""Jobs for the issue and subtask hierarchy."""
