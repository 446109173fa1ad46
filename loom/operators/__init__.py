"""``DataFrame -> DataFrame`` building blocks.

* ``graph``, ``ranking``            - graph stages and the distributed total rank
* ``text``, ``vocab``, ``subwords`` - counting, vocabularies and id encodings
* ``datasets``, ``labels``          - splits, batches, per-class picks, label maps
* ``metrics``, ``history``          - classification metrics and training history
* ``linear``, ``fitting``           - stored linear heads in Arrow batches, MLlib heads
* ``resize``, ``augment``, ``encoders``, ``activation_maps`` - picture batches
"""
