SELECT root_id, path
FROM {{_files}}
WHERE parts[-1] NOT IN (
    '__init__.py', '__main__.py', 'conftest.py', 'setup.py', 'setup.cfg',
    'requirements.txt', 'requirements.extra.txt', 'README.md'
)
