"""The batch jobs: import lines, flatten records, route fields, count authors."""
