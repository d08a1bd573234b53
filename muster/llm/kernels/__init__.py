"""The numerical steps that the corpus operators run inside a task, on bounded input."""
