import os

# Local Spark already uses every core, so extra NumPy threads would only compete for CPU.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
