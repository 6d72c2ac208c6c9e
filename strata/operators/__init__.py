"""DataFrame operators: combining batches, cleaning, profiling, versions, running maxima and schema conform."""
