"""Stages of the site-selection job, composed from operators.

``registries``  clean each business registry into located sites
``universe``    stack the registries and place sites in community areas
``census``      pivot estimates, assign tracts to areas, roll up, map tables
``selection``   keep sites of qualifying areas and count them
``audits``      lost rows, repeated keys and title coverage
``run``         the whole job with stored, restartable stages
"""
